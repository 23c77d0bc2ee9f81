"""Deterministic hashes: feature buckets and seeded row selection."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import unnest_struct

#: Number of feature buckets of the classifier.
NUM_FEATURES = 100_000


def hashed_term_counts(df: DataFrame, tokens_col: str, num_features: int = NUM_FEATURES,
                       keep: list[str] | None = None) -> DataFrame:
    """One row per input row and bucket: ``feature int, tf double``.

    A token's bucket is the non-negative remainder, modulo ``num_features``,
    of the 32-bit MurmurHash3 (x86, seed 42) of its UTF-8 bytes; colliding
    tokens add up. This is MLlib's ``HashingTF``, run on the JVM; the sparse
    vector is unpacked to one row per stored bucket, never made dense. Rows
    without tokens give no rows. Note that SQL ``hash()`` is a different
    MurmurHash3 variant and gives other buckets.
    """
    keep = keep or []
    hashed = HashingTF(inputCol=tokens_col, outputCol="_tf_vector",
                       numFeatures=num_features).transform(df.select(*keep, tokens_col))
    vec = F.unwrap_udt("_tf_vector")
    return unnest_struct(hashed, keep, F.arrays_zip(vec.indices.alias("feature"),
                                                    vec.values.alias("tf")), "feature")


def seeded_bucket(seed: int | str, key: Column, modulus: int) -> Column:
    """``int(first 8 hex digits of md5('<seed>:<key>'), 16) % modulus``.

    Depends only on the seed and the key, so a selection made with it is the
    same on every run and under any partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)).cast("int")
