"""The stages of the corpus pipeline: what goes, what stays, and that kept rows come through unchanged."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P
from lexigraph.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    """The odd rows among made-up texts of two languages, some with an invented insult."""
    rng, rows = random.Random(9), []
    for i in range(400):
        lang = ("en", "fr")[i % 2]
        words = "the house and garden were quiet that evening when she came back from town with bread" if lang == "en" else (
            "la maison et le jardin étaient calmes ce soir quand elle revint de la ville avec du pain")
        text = rng.choices(words.split(), k=60)
        if i % 5 == 0:
            text[rng.randrange(60)] = "grumpfel"
        rows.append((1000 + i, " ".join(text), lang, None, 1, "x", 1, "g"))
    return odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema)).cache()


@pytest.fixture(scope="module")
def labels(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run"))
    docs.where("doc_id >= 1000 and doc_id % 3 <> 0").selectExpr(
        "doc_id", "1 quality", "int(text like '%grumpfel%') toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_texts_without_letters_go(spark, docs):
    kept = P.known_language(spark, docs, "")
    assert kept.columns == docs.columns and set(_rows(kept)) <= set(_rows(docs))
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert not {4, 5, 6, 9, 10, 15} & set(ids) and ids.count(0) == 2 and {1, 12} | set(range(1000, 1400)) <= set(ids)


def test_toxic_texts_go(spark, docs, labels):
    kept = P.not_toxic(spark, docs, labels)
    toxic = docs.where("text like '%grumpfel%'")
    assert kept.columns == docs.columns and set(_rows(kept)) <= set(_rows(docs))
    assert kept.join(toxic, "doc_id", "left_semi").count() <= 4
    assert kept.count() >= docs.count() - toxic.count() - 4 and kept.where("text is null").count() == 2


def test_one_of_each_group_stays(spark, docs):
    again = docs.unionByName(docs.where("doc_id in (7, 1000, 12)"))
    kept = P.one_of_each(spark, again, "")
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    # Rows 0 to 3 are copies; row 0 occurs twice with different columns.
    assert kept.columns == docs.columns and ids.count(0) == 2 and not {1, 2, 3} & set(ids)
    assert ids.count(7) == ids.count(1000) == ids.count(12) == 1 and {4, 5, 6, 15} <= set(ids)


@pytest.mark.parametrize("name, stage", P.STAGES)
def test_no_documents(spark, no_docs, labels, name, stage):
    assert stage(spark, no_docs, labels).count() == 0


def test_the_whole_pipeline(spark, small):
    packed = P.run(spark, small)
    pieces = packed.groupBy("sequence_id").agg({"length": "sum"}).toPandas()
    assert pieces["sum(length)"].max() <= 1024
    ids = packed.where("piece = 0").select("doc_id")
    assert 0 < ids.count() == ids.distinct().count() < read_table(spark, small, "documents").count()
