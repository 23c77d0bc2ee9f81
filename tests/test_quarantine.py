"""Rows set aside by the ingest jobs, with their reasons.

All rows are made up for the test: odd labels, missing fields, tabs inside
texts and malformed friend tokens.
"""

from __future__ import annotations

import datetime as dt

from lexigraph.operators import graph as G
from lexigraph.operators import messages as M

SMS = "msg_id bigint, label string, text string, sender string, sent_at timestamp, received_at timestamp"
T = dt.datetime(2026, 2, 1, 12, 0)


def test_sms_ingest_reasons_and_clean_rows(spark):
    rows = [
        (1, "ham", "see you at 5", "a", T, T),
        (1, "ham", "see you at 5", "a", T, T),          # a redelivery
        (2, " SPAM ", "WIN a prize", "b", T, T),        # label normalised
        (3, None, "no label", "a", T, T),
        (4, "spma", "misspelt label", "a", T, T),
        (5, "", "empty label", "a", T, T),
        (6, "ham", None, "a", T, T),
        (7, "spam", "tab\tinside", "a", T, T),
        (8, None, None, "a", T, T),                      # first reason wins
        (9, "ham", "", "a", None, T),                    # empty text is kept
    ]
    clean, quarantine = M.ingest(spark.createDataFrame(rows, SMS))
    assert sorted((r.msg_id, r.label, r.text) for r in clean.collect()) == [
        (1, "ham", "see you at 5"), (2, "spam", "WIN a prize"), (9, "ham", "")]
    assert sorted((r.msg_id, r.reason) for r in quarantine.collect()) == [
        (3, "null_label"), (4, "bad_label"), (5, "bad_label"), (6, "null_text"),
        (7, "tab_in_text"), (8, "null_label")]
    counts = {r.reason: r.n for r in M.reason_counts(quarantine).collect()}
    assert counts == {"null_label": 2, "bad_label": 2, "null_text": 1, "tab_in_text": 1}


def test_late_arrivals(spark):
    rows = [
        (1, "ham", "x", "a", T - dt.timedelta(hours=2), T),     # late
        (2, "ham", "x", "a", T + dt.timedelta(minutes=10), T),  # future clock
        (3, "ham", "x", "a", None, T),                           # no send time
        (4, "ham", "x", "a", T - dt.timedelta(minutes=30), T),  # on time
        (5, "ham", "x", "a", T + dt.timedelta(minutes=4), T),   # on time, within 5 minutes
    ]
    got = {r.msg_id: (r.status, r.delay_s) for r in M.late_arrivals(spark.createDataFrame(rows, SMS)).collect()}
    assert got == {1: ("late", 7200.0), 2: ("future", -600.0), 3: ("no_sent_time", None)}


def test_rejected_friend_tokens(spark):
    lines = spark.createDataFrame(
        [(1, "2, 3,n/a,,4,"), (2, None), (3, ""), (4, "99999999999999999999,5"), (1, "x1")],
        "user_id bigint, friends string")
    got = sorted(tuple(r) for r in G.rejected_tokens(lines).collect())
    assert got == [(1, "n/a", "not_a_number"), (1, "x1", "not_a_number"),
                   (4, "99999999999999999999", "out_of_range")]
    adjacency = {r.user_id: list(r.friends) for r in G.adjacency(lines).collect()}
    assert adjacency == {1: [2, 3, 4], 2: [], 3: [], 4: [5]}
