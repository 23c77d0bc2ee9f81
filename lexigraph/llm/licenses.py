"""Finding license notices in texts by diagonal voting.

All runs of a few words in a text are joined with the places where the same runs stand in known notices. A hit at word
``p`` of the text and word ``q`` of a notice votes for the diagonal ``p - q``, the place where the notice would start. A
notice quoted in full piles its votes on one diagonal; a changed, added or lost word moves the rest to a diagonal nearby.
So neighbouring diagonals are merged, and a merged span is verified by how much of the notice it covers, in how many words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.words import PUNCTUATION, chain, words
from lexigraph.sources.tables import read_table

#: Words in a run.
RUN = 3

#: Short phrases that name a license wherever their words stand together.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

#: Openings of the usual notices. A text may quote them with small changes.
NOTICES = {
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-3": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
        "This work is licensed under the GNU General Public License, version 3",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "Released under the MIT License",
    ],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Diagonals this close belong to one quotation of a notice.
SLACK = 4
#: Share of a notice's runs that a quotation must hold.
COVERED = 0.6

#: Key of the row that every text gets besides its runs, so that texts without a hit stay.
_TEXT = 0


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the texts; hashes of their runs, each text's closed by ``_TEXT``; the offsets of those."""
    counts, hashes, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, found in words(texts, PUNCTUATION):
        padded = np.concatenate([found.hashes, np.zeros(RUN, np.uint64)])
        run = padded[: len(found.hashes)]
        for k in range(1, RUN):
            run = chain(run, padded[k : len(run) + k])
        n = np.diff(found.offsets)
        left = np.repeat(found.offsets[1:], n) - np.arange(len(run))
        size = np.maximum(n - RUN + 1, 0)
        counts.append(n)
        hashes.append(np.insert(run[left >= RUN], np.cumsum(size), np.uint64(_TEXT)))
        sizes.append(size + 1)
    return np.concatenate(counts), np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def notice_runs(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """``(key, notice, label, exact, runs, at)``: every run of every phrase and notice, and the row for texts without one."""
    rows = [(_TEXT, -1, None, False, 0, 0)]
    given = [(label, text, exact) for exact, group in ((True, phrases), (False, notices))
             for label, texts in group.items() for text in texts]
    for notice, (label, text, exact) in enumerate(given):
        count, keys, _ = _runs(pa.array([text]))
        if count[0] < RUN:
            raise ValueError(f"a phrase or notice needs {RUN} words or more: {text!r}")
        rows += [(int(key), notice, label, exact, len(keys) - 1, at) for at, key in enumerate(keys[:-1].view(np.int64))]
    return spark.createDataFrame(rows, "key long, notice int, label string, exact boolean, runs int, at int")


def license_scan(docs: DataFrame, phrases: dict[str, list[str]] = PHRASES,
                 notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """License phrases and notices in every text.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``, a row per document.
    ``n_base`` counts the places where a phrase's words stand one after the other, ``first_word`` and ``last_word`` are
    the first and the last such place (words from 0), null without one. ``labels`` adds the licenses of verified notices
    and ``score`` is the largest share of a phrase or notice that the text holds, 0 without any. Words are letters and
    digits, with A-Z lower-cased. A null text counts as empty. Repeated rows are returned each; other columns are ignored.
    """

    def hashed(batches):
        for batch in batches:
            counts, keys, offsets = _runs(batch["text"])
            keys = pa.LargeListArray.from_arrays(offsets, keys.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(counts), keys],
                                             ["row", "doc_id", "n_words", "keys"])

    runs = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(hashed, "row long, doc_id long, n_words long, keys array<long>")
            .select("row", "doc_id", "n_words", F.posexplode("keys").alias("word", "key")))
    # The notices are constants of a few hundred words, so their table is always small enough to broadcast.
    diagonals = (runs.join(F.broadcast(notice_runs(docs.sparkSession, phrases, notices)), "key")
                 .withColumn("start", F.when(F.col("notice") >= 0, F.col("word") - F.col("at")).otherwise(0))
                 .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "runs", "start")
                 .agg(F.count(F.lit(1)).alias("votes"), F.collect_set("at").alias("held"), F.max("word").alias("last")))

    nearby = Window.partitionBy("row", "notice").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("start").over(nearby) > F.when(F.col("exact"), 0).otherwise(SLACK), F.lit(True))
    spans = (diagonals.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(nearby))
             .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "runs", "span")
             .agg(F.min("start").alias("start"), F.max("last").alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held")))
    length = F.col("last") - F.col("start") + 1
    covered = F.when(F.col("notice") < 0, 0.0).otherwise(F.col("held") / F.col("runs"))
    base = F.col("exact") & (F.col("held") == F.col("runs"))
    verified = base | (~F.col("exact") & (covered >= COVERED) & (length <= 2 * F.col("runs") + SLACK))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
                 labels(base).alias("base_labels"), labels(verified).alias("labels"),
                 F.coalesce(F.max(F.when(verified, covered)), F.lit(0.0)).alias("score"))
            .drop("row"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan(read_table(spark, base_dir, "documents"))
