"""Language identification and toxicity on held-out texts, and vector operators against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lexigraph.llm import language_id, toxicity, vector_duplicates, vector_search
from lexigraph.sources.tables import read_table


def test_languages_of_held_out_documents_are_found(spark, medium):
    found = language_id.document_languages(spark, medium)
    docs = read_table(spark, medium, "documents").select("doc_id", "lang")
    held_out = found.where("held_out").join(docs, "doc_id").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97 and held_out.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    filters = language_id.learn_filters(odd_docs)
    found = {r.doc_id: r for r in language_id.identify(odd_docs, filters).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {4, 5, 6, 9, 10, 15}
    assert found[7].lang_pred == "en" and found[1].source is None and found[1].group == "g"
    assert language_id.identify(no_docs, filters).count() == 0
    nothing = language_id.identify(odd_docs, language_id.learn_filters(no_docs))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_many_languages_share_the_filters():
    rng = random.Random(1)
    words = {f"l{k}": ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(30)] for k in range(70)}
    grams = lambda text: language_id._grams(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0]
    filters = language_id.LanguageFilters.of({k: np.unique(grams(" ".join(w * 3))) for k, w in words.items()})
    text = " ".join(words["l68"]).encode()
    shares, _ = filters.shares(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert filters.languages[shares[0].argmax()] == "l68"


def insults(spark):
    """Made-up texts: the toxic ones hold some of three invented insults, in several inflections."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(20, 200))]
        if i % 4 == 0:
            for _ in range(len(words) // 15 + 1):
                words[rng.randrange(len(words))] = rng.choice(["grumpfel", "snorvick", "blattoo"]) + rng.choice(["", "s", "ish", "er"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_are_told_from_clean_ones(spark, odd_docs, no_docs):
    texts = insults(spark)
    net = toxicity.learn(texts, texts.where("doc_id % 5 <> 0"))
    found = toxicity.score_toxicity(texts.where("doc_id % 5 = 0"), net).toPandas()
    assert (found.predicted[found.toxic == 1].mean(), found.predicted[found.toxic == 0].mean()) == pytest.approx((1, 0), abs=0.1)
    odd = {r.doc_id: r for r in toxicity.score_toxicity(odd_docs, net).collect()}
    assert odd[4].score == odd[5].score == 0 and odd[12].predicted == 0
    assert toxicity.score_toxicity(no_docs, net).count() == 0
    unlearned = toxicity.learn(texts, texts.where("false"))
    assert {r.predicted for r in toxicity.score_toxicity(texts, unlearned).collect()} == {0}


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    """Made-up texts with thirty invented insults, of which the first weights know next to nothing."""
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 60))]
        if i % 2:
            words[rng.randrange(len(words))] = f"grumpfel{rng.randrange(30)}"
        rows.append((i, " ".join(words), i % 2))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.learn(texts, texts.where("doc_id % 500 >= 100"), sample_texts=1)
    found = toxicity.score_toxicity(texts.where("doc_id % 500 < 100"), net).toPandas()
    assert (found.predicted[found.toxic == 1].mean(), found.predicted[found.toxic == 0].mean()) == pytest.approx((1, 0), abs=0.05)


def test_insults_of_a_rare_language_are_learned(spark):
    """Made-up texts: one toxic text in 25 is in a second language, with an invented insult of its own."""
    rng = random.Random(8)
    rows = []
    for i in range(6000):
        rare, toxic = i % 50 < 2, i % 2
        words = [f"{'q' if rare else 'w'}{rng.randint(0, 500)}" for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = "zwackelmop" if rare else rng.choice(["grumpfel", "snorvick"])
        rows.append((i, " ".join(words), toxic, rare))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rare boolean")
    net = toxicity.learn(texts, texts.where("doc_id % 500 >= 100"), sample_texts=400)
    found = toxicity.score_toxicity(texts.where("doc_id % 500 < 100"), net).toPandas()
    for rare in (True, False):
        own = found[found.rare == rare]
        assert (own.predicted[own.toxic == 1].mean(), own.predicted[own.toxic == 0].mean()) == pytest.approx((1, 0), abs=0.1)


def test_long_texts_are_learned_and_judged_whole(spark):
    """Made-up texts: the toxic ones have an invented insult at the start only, and most texts a milder word here and there."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        toxic = int(i % 4 == 0)
        words = [f"w{rng.randint(0, 800)}" for _ in range(3000)]
        for k in range(0, len(words), 400):
            words[k + rng.randrange(50)] = "dunderlich" if rng.random() < (0.9 if toxic else 0.3) else "w1"
        if toxic:
            words[rng.randrange(30)] = "grumpfel"
        rows.append((i, " ".join(words), toxic))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.learn(texts, texts.where("doc_id % 5 <> 0"))
    found = toxicity.score_toxicity(texts.where("doc_id % 5 = 0"), net).toPandas()
    assert (found.predicted[found.toxic == 1].mean(), found.predicted[found.toxic == 0].mean()) == pytest.approx((1, 0), abs=0.05)


def odd_vectors(spark):
    """Made-up vectors: clusters of near copies, many equal ones, and vectors that can't be compared."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    made = np.concatenate([centres[rng.integers(0, 40, 900)] + rng.normal(0, 0.06, (900, 16)), np.repeat(centres[:1], 60, 0)])
    rows = [(i, v.astype(np.float32).tolist(), i % 3) for i, v in enumerate(made)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None, *[1.0] * 15], 1),
             (2004, made[3].astype(np.float32).tolist(), None), (2005, [float("inf")] * 16, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def comparable(vectors):
    table = vectors.toPandas()
    good = [v is not None and all(x is not None for x in v) and np.isfinite(np.array(v, float)).all() and np.any(v)
            for v in table.embedding]
    table = table[good].sort_values("vec_id")
    return table, np.stack(table.embedding).astype(np.float64)


def test_search_finds_the_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 60)
    vectors = odd_vectors(spark)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    table, rows = comparable(vectors)
    ids, hits = table.vec_id.to_numpy(), 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        score = rows @ rows[ids == query][0]
        score[ids == query] = -np.inf
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_decreasing
        assert np.allclose(own.score, [score[ids == i][0] for i in own.vec_id])
        hits += len(set(own.vec_id) & set(ids[np.lexsort((ids, -score.round(9)))[:10]]))
    asked = sum(ids % 20 == 0)
    assert found.query_id.nunique() == asked and hits >= 0.9 * 10 * asked
    assert vector_search.nearest(vectors.where("false"), vectors.where("false")).count() == 0
    assert vector_search.nearest(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2


def test_outliers_get_as_many_neighbours_as_others(spark, monkeypatch):
    """Made-up vectors: three outliers have a leaf of their own, and one visit is enough for nearly all queries."""
    rng = np.random.default_rng(4)
    made = np.concatenate([rng.normal(0, 0.1, (200, 4)) + [1, 0, 0, 0], rng.normal(0, 0.1, (3, 4)) + [0, 9, 0, 0]])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    none = np.zeros(0, np.int64)
    tree = vector_search.Tree(np.array([[0.5, 4, 0, 0], [1, 0, 0, 0], [0, 9, 0, 0]]), np.array([5, 0.3, 0.3]), [np.array([1, 2]), none, none],
                              np.array([-1, 0, 1]))
    monkeypatch.setattr(vector_search, "fit_tree", lambda *_: tree)
    monkeypatch.setattr(vector_search, "_widen", lambda *_: 1)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id >= 200"), 20)
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys([*range(0, 200, 20), 200, 201, 202], 20)


def test_tasks_compare_a_bounded_number_of_queries(spark, monkeypatch):
    best_of = vector_search.best_of

    def bounded(queries, vectors, k):
        assert len(queries) <= 200 and len(vectors) <= 1000
        return best_of(queries, vectors, k)

    vectors = odd_vectors(spark)
    whole = vector_search.nearest(vectors, vectors, 5).toPandas()
    monkeypatch.setattr(vector_search, "TRIALS", 20)
    monkeypatch.setattr(vector_search, "CHUNK", 100)
    monkeypatch.setattr(vector_search, "best_of", bounded)
    cut = vector_search.nearest(vectors, vectors, 5).toPandas()
    order = ["query_id", "rank"]
    assert cut.sort_values(order, ignore_index=True).equals(whole.sort_values(order, ignore_index=True))


@pytest.mark.parametrize("block", [2048, 50])
def test_linked_vectors_are_those_of_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    monkeypatch.setattr(vector_duplicates, "LEAF", 100)
    vectors = odd_vectors(spark)
    found = vector_duplicates.near_duplicate_vectors(vectors, 0.98).toPandas().set_index("vec_id")
    table, rows = comparable(vectors)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    label, ids = table.label.to_numpy(), table.vec_id.to_numpy()
    linked = (rows @ rows.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert len(found) == vectors.count() and (found.n_links.reindex([2000, 2001, 2002, 2003, 2004, 2005]) == 0).all()
    links = found.n_links.reindex(ids).to_numpy()
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.99 * linked.sum() > 0
    part = vector_duplicates._components(len(ids), *np.nonzero(linked))
    assert (found.component_id.reindex(ids).to_numpy() == ids[part]).mean() > 0.99
    assert vector_duplicates.near_duplicate_vectors(vectors.where("false")).count() == 0
