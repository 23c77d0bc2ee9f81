"""Bursts of spam: the same as reading all messages at once, however they arrive."""

from __future__ import annotations

import collections
import itertools
import random

from pyspark.sql import functions as F
from lexigraph.plans import spam
from lexigraph.streaming import bursts as B


def plain_bursts(rows):
    """``(sender, started, alerted, ended, messages)`` from ``(sender, microseconds)`` of all spam."""
    sent = collections.defaultdict(list)
    for sender, at in rows:
        sent[sender].append(at)
    found = set()
    for sender, times in sent.items():
        times.sort()
        cuts = [0, *(i for i in range(1, len(times)) if times[i] - times[i - 1] > B.PAUSE), len(times)]
        found |= {(sender, times[a], times[a + 2], times[b - 1], b - a) for a, b in itertools.pairwise(cuts) if b - a >= 3}
    return found


def _micros(df):
    return {tuple(r) for r in df.select("sender", *[F.unix_micros(c) for c in ("started_at", "alerted_at", "ended_at")],
                                        "messages").collect()}


def test_runs_merge_in_any_order():
    rng = random.Random(1)
    for _ in range(200):
        times = [rng.randrange(30) * B.PAUSE // 2 + rng.randrange(3) for _ in range(rng.randrange(1, 20))]
        runs = []
        for at in times:
            runs = B.merge_runs([*runs, ([at], at, 1)])
        assert {("x", r[0][0], r[0][2], r[1], r[2]) for r in runs if r[2] > 2} == plain_bursts([("x", t) for t in times])


def _odd_feed(spark, home):
    """A small feed with odd rows at ``home``. The messages are made up for the test."""
    words = ["win cash now", "claim a free prize", "lunch at noon", "see you at home", "call me later"]
    rows = [(i, "spam" if i % 5 < 2 else " Ham ", f"{words[i % 5]} {words[i % 3]}", "7" if i % 2 else None, i) for i in range(60)]
    rows += [rows[3], rows[4], (None, "spam", "win a prize", "7", 1), (70, None, "free cash", "7", 2), (71, "spam", None, "7", 3),
             (72, "other", "win cash", "7", 4), (73, "ham", "", "7", 5), (74, "spam", "free\tcash", "7", 6), (75, "spam", "a", None, None),
             (76, None, "win free cash", None, 7), (77, "ham", None, "7", 8), (77, "ham", "see you", "7", 8)]
    feed = spark.createDataFrame(rows, "msg_id long, label string, text string, sender string, m int")
    at = F.timestamp_add("MINUTE", "m", F.lit("2026-01-01").cast("timestamp"))
    feed.select("msg_id", "label", "text", "sender", at.alias("sent_at"), at.alias("received_at")).write.parquet(f"{home}/sms_messages.parquet")
    spark.createDataFrame([("a",), ("at",)], "word string").write.parquet(f"{home}/stop_words.parquet")
    return home


def _rounded(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}
