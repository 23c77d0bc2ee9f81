"""The filter audit against filters that are applied one after the other to every document."""

from __future__ import annotations

import itertools
import random
import re

from lexigraph.llm.filter_audit import audit_filters


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """The expected rows: each order filters the documents step by step."""
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)

    def fails(doc_id: int, text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        told = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": first[text] < doc_id}
        return "".join(f for f, bad in told.items() if bad)

    rows = set()
    parts = {}
    for doc_id, text, lang in docs:
        parts.setdefault(lang or "", []).append((doc_id, fails(doc_id, text or "")))
    for part, found in parts.items():
        steps = {}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = found
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                steps[order, step] = (len(left), len(gone), sum(name in f for _, f in found) - len(gone),
                                      sum(name == f for _, f in found), sum(labels.get(d, (0, 0))[0] == 1 for d, _ in gone),
                                      sum(labels.get(d, (0, 0))[1] == 1 for d, _ in gone))
        total = {name: sum(row[1] for (order, step), row in steps.items() if order[step - 1] == name) for name in "ABCDE"}
        rows |= {(part, order, step, *row, total[order[step - 1]]) for (order, step), row in steps.items()}
    return rows


def test_every_order_and_step(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)] + ["Big", "$5", "LOUD", "été", " "]
    docs = []
    for i in range(300):
        if docs and rng.random() < 0.3:
            text = rng.choice(docs)[1]
        else:
            text = rng.choice([" ", "\n", "\t "]).join(rng.choices(words[: rng.choice([20, 400, 405])], k=rng.choice([0, 50, 199, 200, 350])))
        docs.append((i, text, rng.choice(["en", "fr", None, ""])))
    docs += [(1000, None, "en"), (1001, "", "fr"), (1002, None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, fails int, part string")
    known = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()], "doc_id long, quality int, toxic int, text string")
    found = audit_filters(frame, known).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r) for r in found} == plain_audit(docs, labels)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(no_docs, labels).count() == 0
    rows = {(r.filter_order, r.step): r for r in audit_filters(odd_docs, labels).where("part = 'en'").collect()}
    # Document 0 is repeated with its id in another part, so here it is a copy of itself; 1, 5 and 15 are copies too.
    assert (rows["EABCD", 1].removed, rows["EABCD", 1].good_lost, rows["EABCD", 1].toxic_lost) == (4, 1, 1)
    nameless = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (3, "a", "en")], "doc_id long, text string, lang string")
    assert audit_filters(nameless, labels).where("filter_order = 'EABCD' and step = 1").first().removed == 2
