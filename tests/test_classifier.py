"""The classifier against MLlib and a plain pandas version of the model."""

from __future__ import annotations

import math
import re
import struct

import pandas as pd
import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from lexigraph.operators import classify as C
from lexigraph.plans import spam
from lexigraph.sources.tables import read_table


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as published by its author."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 100_000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def test_buckets_equal_reference_murmur3(spark, small, stops):
    msgs = C.labelled_messages(read_table(spark, small, "sms_messages"))
    tok = C.tokens(msgs, stops).limit(300)
    rows = tok.collect()
    tf = {(r.msg_id, r.feature): r.tf for r in C.hashed_tf(tok).collect()}
    expected = {}
    for r in rows:
        for t in r.tokens:
            key = (r.msg_id, bucket(t))
            expected[key] = expected.get(key, 0.0) + 1.0
    assert tf == expected


def test_tfidf_equals_mllib(spark, small, stops):
    msgs = C.labelled_messages(read_table(spark, small, "sms_messages"))
    feats = C.featurize(msgs, stops)
    tok = feats["tokens"]
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=100_000).transform(tok)
    model = IDF(inputCol="tf", outputCol="v").fit(hashed)
    v = F.unwrap_udt("v")
    mllib = model.transform(hashed).select(
        "msg_id", F.inline(F.arrays_zip(v.indices.alias("feature"), v.values.alias("value"))))
    ours = {(r.msg_id, r.feature): r.value for r in feats["values"].collect()}
    theirs = {(r.msg_id, r.feature): r.value for r in mllib.collect()}
    assert ours.keys() == theirs.keys()
    for k, val in theirs.items():
        assert ours[k] == pytest.approx(val, rel=1e-9, abs=1e-12)


def _pandas_model(sms: pd.DataFrame, stop: set[str]):
    norm = sms["label"].str.strip().str.lower()
    ok = sms["label"].notna() & sms["text"].notna() & norm.isin(["ham", "spam"]) & ~sms["text"].fillna("").str.contains("\t")
    msgs = sms[ok].assign(label=norm[ok]).drop_duplicates("msg_id")
    drop = re.compile(r"[^\w\s]")
    rows = []
    for mid, text in zip(msgs["msg_id"], msgs["text"]):
        cleaned = drop.sub("", text.lower())
        toks = [t for t in re.findall(r"\w+", cleaned) if t not in stop]
        for t in toks:
            rows.append((mid, bucket(t)))
    tf = pd.DataFrame(rows, columns=["msg_id", "feature"]).value_counts().rename("tf").reset_index()
    m = len(msgs)
    df = tf.groupby("feature").size().rename("df")
    tf = tf.join(df, on="feature")
    tf["value"] = tf["tf"] * [math.log((m + 1) / (d + 1)) for d in tf["df"]]
    import hashlib
    split = {mid: ("train" if int(hashlib.md5(f"567:{mid}".encode()).hexdigest()[:8], 16) % 100 < 80 else "test")
             for mid in msgs["msg_id"]}
    msgs = msgs.assign(split=msgs["msg_id"].map(split))
    train = msgs[msgs["split"] == "train"]
    priors = train["label"].value_counts(normalize=True).to_dict()
    tv = tf.merge(train[["msg_id", "label"]], on="msg_id")
    pos = tv[tv["value"] > 0]
    lik = pos.groupby(["label", "feature"])["value"].mean().to_dict()
    test = msgs[msgs["split"] == "test"]
    by_msg = {k: g for k, g in tf[tf["value"] > 0].groupby("msg_id")}
    preds = {}
    for mid in test["msg_id"]:
        best = None
        for label in sorted(priors):
            s = math.log(priors[label])
            g = by_msg.get(mid)
            if g is not None:
                for f, val in zip(g["feature"], g["value"]):
                    s += val * math.log(lik.get((label, f), 1e-9))
            if best is None or s > best[0]:
                best = (s, label)
        preds[mid] = best[1]
    return preds


def test_predictions_equal_pandas_model(spark, small):
    """Python's re is Unicode-aware, so \\w here matches the Spark pattern classes."""
    sms = read_table(spark, small, "sms_messages").toPandas()
    stop = {r.word for r in read_table(spark, small, "stop_words").collect()}
    expected = _pandas_model(sms, stop)
    got = {r.msg_id: r.prediction for r in spam.sms_predict_test(spark, small).collect()}
    assert got == expected


def test_split_is_disjoint_complete_and_partition_free(spark, small):
    msgs = C.labelled_messages(read_table(spark, small, "sms_messages"))
    a = {r.msg_id: r.split for r in C.assign_split(msgs).collect()}
    b = {r.msg_id: r.split for r in C.assign_split(msgs.repartition(7)).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    assert len(a) == msgs.count()


def test_priors_sum_to_one(spark, small):
    total = sum(r.prior for r in spam.sms_class_priors(spark, small).collect())
    assert total == pytest.approx(1.0)


def test_cross_validation_folds_cover_everyone(spark, small):
    rows = spam.spam_cross_validation(spark, small).collect()
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    n = C.labelled_messages(read_table(spark, small, "sms_messages")).count()
    assert sum(r.n_test for r in rows) == n
    for r in rows:
        assert 0.0 <= r.accuracy <= 1.0


def test_predict_all_agrees_with_test_predictions(spark, small):
    allp = {r.msg_id: r.prediction for r in spam.sms_predict_all(spark, small).collect()}
    testp = {r.msg_id: r.prediction for r in spam.sms_predict_test(spark, small).collect()}
    assert all(allp[k] == v for k, v in testp.items())
