"""Near duplicates, language model and license scan against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from lexigraph.llm.corpus_counts import Totals, corpus_totals, merge_counts
from lexigraph.llm.jaccard_join import near_duplicates
from lexigraph.llm.language_model import ORDER, PRIOR, score_texts
from lexigraph.llm.licenses import PHRASES, license_scan
from lexigraph.llm.words import distinct, mix


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def classes(texts, size, percent):
    sets = {i: {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if (w := split(t)) else set()
            for i, t in texts.items()}
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def families(spark):
    """Made-up families of near copies: every copy changes other words, so that not all copies of a text link directly."""
    rows = []
    for family in range(4):
        words = [f"w{family}x{k}" for k in range(120)]
        for copy in range(30):
            own = list(words)
            for k in range(copy % 6):
                own[(copy * 17 + k * 29) % 120] = f"changed{copy}n{k}"
            rows.append((family * 100 + copy, " ".join(own)))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_are_those_of_a_comparison_of_all_pairs(spark, odd_docs, size, percent):
    for docs in (odd_docs.select("doc_id", "text"), families(spark)):
        found = near_duplicates(docs, size, percent, block_bytes=20_000).collect()
        assert len(found) == docs.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(
            {r.doc_id: r.text for r in docs.collect()}, size, percent)


def test_distinct_values_rise_and_occur_once():
    values = mix(np.random.default_rng(3).integers(0, 500, 2000).astype(np.uint64))
    assert distinct(values).tolist() == sorted(set(values.tolist()))
    assert distinct(values[:0]).tolist() == [] and distinct(values[:1]).tolist() == values[:1].tolist()


def expected_scores(rows, order):
    """The definition, word by word. A history holds up to ``order - 1`` tokens, where ``<s>`` stands before a text."""
    tokens = [(i, ["<s>", *split(t), None], trained) for i, t, trained in rows]
    grams = lambda own, k: [tuple(own[k - n : k]) for n in range(1, min(order, k) + 1)]
    counts = Counter(gram for _, own, trained in tokens if trained for k in range(1, len(own) + 1) for gram in grams(own, k))
    words = {g: n for g, n in counts.items() if len(g) == 1 and g != ("<s>",)}
    unseen = sum(words.values()) + len(words) + 1

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / unseen
        return (counts[gram] + PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + PRIOR)

    for i, own, _ in tokens:
        yield i, (len(own) - 1, sum(counts[(t,)] > 0 for t in own[1:]), sum(math.log10(chance((t,))) for t in own[1:]),
                  sum(math.log10(chance(grams(own, k)[-1])) for k in range(2, len(own) + 1)))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_automaton_gives_the_smoothed_probabilities(odd_docs, order):
    docs = odd_docs.where("doc_id <> 12 or text is null")
    train = F.col("doc_id") % 3 != 0
    found = {r.doc_id: r for r in score_texts(docs, train, order, block_bytes=100).collect()}
    for i, (size, known, base, score) in expected_scores([(r.doc_id, r.text, r.doc_id % 3 != 0) for r in docs.collect()], order):
        assert (found[i].n_tokens, found[i].n_known) == (size, known)
        assert found[i].base_score == pytest.approx(base) and found[i].score == pytest.approx(score)


def test_long_texts_are_scored_whole(spark):
    text = " ".join(f"w{k % 7} v{k % 11}" for k in range(3000))
    docs = spark.createDataFrame([(1, text), (2, "w1 v1 other")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, F.lit(True)).collect()}
    for i, (*_, score) in expected_scores([(1, text, True), (2, "w1 v1 other", True)], ORDER):
        assert found[i] == pytest.approx(score)


@pytest.mark.parametrize("direct", [1, 100])
def test_every_block_gets_the_totals_of_its_own_keys(spark, direct):
    """Made-up keys of two kinds in 23 blocks, exchanged directly and through crews."""
    def count(table):
        rng = np.random.default_rng(table["block"][0].as_py())
        made = [mix(rng.integers(0, most, 500).astype(np.uint64)) for most in (50, 3000)]
        return [merge_counts(keys, np.arange(500) % 3)[:2] for keys in made]

    blocks = [count(pa.table({"block": [b]})) for b in range(23)]
    rows = corpus_totals(spark.range(23).select(F.col("id").cast("int").alias("block")), 23, count, direct).toArrow()
    for kind in (0, 1):
        totals = Counter()
        for block in blocks:
            totals.update(dict(zip(*(x.tolist() for x in block[kind]))))
        for b, block in enumerate(blocks):
            told = Totals(rows.filter(pc.equal(rows["block"], b)))
            assert told.of(kind).tolist() == [totals[key] for key in block[kind][0].tolist()]
            assert (told.seen(kind), told.distinct(kind)) == (sum(totals.values()), sum(n > 0 for n in totals.values()))


def test_license_phrases_are_those_of_a_word_by_word_search(spark, odd_docs):
    texts = ["Under the MIT License, and UNDER-THE-MIT-LICENSE.", "apache license, version 20", "(CC BY-NC 4.0) cc by nc cc by", None,
             "This program is free software: you can redistribute it and or change it under the terms of the GNU General Public "
             "License as published by the Free Software Foundation, either version 3 of the License"]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = {r.doc_id: r for r in license_scan(docs).collect()}
    for row in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row.text))
        places = [(k, label) for label, group in PHRASES.items() for phrase in group for k in range(len(words))
                  if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert found[row.doc_id][1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                          ",".join(sorted({label for _, label in places})))
    assert found[104].labels == "gpl-3" and 0.6 <= found[104].score < 1


def test_empty_tables_give_empty_results(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert license_scan(no_docs).count() == 0
