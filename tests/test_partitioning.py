"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

import pytest

from lexigraph.plans import friends, search, spam


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job", [
    search.plot_top_terms,
    search.similar_plots,
    friends.friend_recommendations,
    friends.friend_sample_users,
    spam.sms_predict_test,
])
def test_same_result_for_any_shuffle_partitions(spark, small, job):
    results = []
    for partitions in ("1", "7", "23"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(_rows(job(spark, small)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
