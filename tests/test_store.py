"""Tables updated by key: old versions are merged, and readers open few of them."""

from __future__ import annotations

import random

from lexigraph.plans import index, store

SCHEMA = "k bigint, v string"


def test_many_batches_are_read_from_few_folders(spark, scratch_dir):
    rng, expected, home = random.Random(1), {}, f"{scratch_dir}/table"
    for batch in range(2 * store.MERGE_AFTER + 3):
        rows = {rng.randrange(40): f"{batch}" for _ in range(5)}
        expected |= rows
        store.write_changes(spark.createDataFrame(list(rows.items()), SCHEMA).coalesce(1), home, keys=["k"])
        paths = store.change_paths(spark, home)
        assert len(paths) <= store.MERGE_AFTER
    assert dict(store.read_changes(spark, home, ["k"], SCHEMA).collect()) == expected
    # A merge that was stopped before its end is ignored.
    store.read_changes(spark, home, ["k"], SCHEMA).limit(0).write.parquet(f"{store.version_path(home, 23)}/m-0/part")
    assert store.change_paths(spark, home) == paths


def test_the_plot_index_merges_its_versions(spark, stops, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "MERGE_AFTER", 2)
    plots = [(i, f"orla met tamsin{i % 3} again{i}") for i in range(8)]
    for i in range(0, 8, 2):
        part = spark.createDataFrame(plots[i : i + 2], "movie_id long, summary string")
        found = index.apply_batch(spark, f"{scratch_dir}/parts", part, f"{i}", stops)
    every = spark.createDataFrame(plots, "movie_id long, summary string")
    whole = index.apply_batch(spark, f"{scratch_dir}/whole", every, "all", stops)
    assert sorted(found.collect()) == sorted(whole.collect())
    assert len(store.change_paths(spark, f"{scratch_dir}/parts", index.STATE_MARKER)) <= 2
    assert index.load_state(spark, f"{scratch_dir}/parts")["batches"] == ["0", "2", "4", "6"]
