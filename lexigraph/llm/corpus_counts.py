"""Corpus-wide counts of word sequences, handed back to the documents that hold them.

A count table of all word sequences is about as large as the corpus, so it can be neither broadcast nor joined word by
word at a bearable price. Here documents are dealt into blocks. A block sends every distinct key it holds, with the
block's own count, to the key's bucket; buckets add the counts up over all blocks and answer each block with the totals
of the keys it asked about. Keys travel as sorted arrays, so a row stands for thousands of keys, and an answer needs no
keys at all: it lists the totals in the order of the question.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in a block of documents, on average. Sets the memory of a task; a longer text makes a larger block.
BLOCK_BYTES = 8 << 20
#: Blocks that exchange counts without a step in between.
DIRECT = 128

#: For each kind of key: its distinct keys in rising order, and the count of each.
Counted = list[tuple[np.ndarray, np.ndarray]]


def in_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal documents into blocks by a hash of the row: the documents with a ``block`` column, and the block count."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(64))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    return docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int")), blocks


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first, then the next ones: small values leave long runs of zeros."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in rising order, the sum of counts of each, and each row's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.uint64), place


def _questions(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, buckets: range, of: int) -> list[tuple]:
    """A row for each of the ``buckets``, out of ``of`` equal ranges of keys, with the sorted keys that fall into it.

    Low bits that no key has set aren't sent.
    """
    used = int(np.bitwise_or.reduce(keys)) if len(keys) else 0
    spare = np.uint64(max(0, (used & -used).bit_length() - 1))
    place = ((keys >> np.uint64(32)) * np.uint64(of)) >> np.uint64(32)
    cuts = np.searchsorted(place, np.arange(buckets.start, buckets.stop + 1, dtype=np.uint64)).tolist()
    return [(block, kind, bucket, int(spare), pack(np.diff(keys[a:b] >> spare, prepend=np.uint64(0))), pack(counts[a:b]))
            for bucket, a, b in zip(buckets, cuts, cuts[1:])]


def _asked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of some questions, one after the other, and where each question's keys end."""
    keys = [np.cumsum(unpack(x.as_buffer(), np.uint64), dtype=np.uint64) << np.uint64(spare)
            for x, spare in zip(table["keys"], table["spare"].to_pylist())]
    return np.concatenate(keys), np.cumsum([len(x) for x in keys])


def _answers(table: pa.Table, totals: np.ndarray, ends: np.ndarray, seen: int, distinct: int) -> pa.Table:
    """A row for each question, with the totals of its keys in its own order."""
    kind = np.uint64 if len(totals) and totals.max() >> np.uint64(32) else np.uint32
    packed = [pack(x) for x in np.split(totals.astype(kind), ends[:-1])]
    same = lambda value, type_: pa.array([value] * len(table), type_)
    return pa.table([table["block"], table["kind"], table["bucket"], pa.array(packed, pa.binary()),
                     same(np.dtype(kind).itemsize, pa.int32()), same(seen, pa.int64()), same(distinct, pa.int64())],
                    names=["block", "kind", "bucket", "totals", "width", "seen", "distinct"])


def corpus_totals(blocks: DataFrame, n_blocks: int, count: Callable[[pa.Table], Counted], direct: int = DIRECT) -> DataFrame:
    """Totals over all blocks for the keys that ``count`` finds in each: ``(block, kind, bucket, totals, width, seen, distinct)``.

    Every block gets one row from every bucket and kind. ``seen`` and ``distinct`` are the bucket's sum of counts and
    its number of keys with a count above zero; added up over a block's rows they describe the whole corpus.

    Up to ``direct`` blocks ask the buckets themselves, which takes a row for each block and bucket. More blocks form
    crews, about as many as a crew has members: a crew merges its members' questions about a wide range of keys, asks the
    buckets of that range, and passes the answers on. Rows then grow with the power 1.5 of the blocks, not with their square.
    """
    crews = 1 if n_blocks <= direct else math.isqrt(n_blocks - 1) + 1
    wide = n_blocks if crews == 1 else crews
    narrow = -(-n_blocks // wide)
    question = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()),
                          ("spare", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    questions = "block int, kind int, bucket int, spare int, keys binary, counts binary"
    answers = "block int, kind int, bucket int, totals binary, width int, seen long, distinct long"
    table_of = lambda rows: pa.table([pa.array(x, t) for x, t in zip(zip(*rows), question.types)], schema=question)

    def ask(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        return table_of([row for kind, (keys, counts) in enumerate(count(table))
                         for row in _questions(block, kind, keys, counts.astype(np.uint64), range(wide), wide)])

    def merge(table: pa.Table) -> pa.Table:
        crew, kind, bucket = (table[c][0].as_py() for c in ("crew", "kind", "bucket"))
        counts = np.concatenate([unpack(x.as_buffer(), np.uint64) for x in table["counts"]])
        keys, counts, _ = merge_counts(_asked(table)[0], counts)
        return table_of(_questions(crew, kind, keys, counts, range(bucket * narrow, (bucket + 1) * narrow), wide * narrow))

    def answer(table: pa.Table) -> pa.Table:
        keys, ends = _asked(table)
        _, totals, place = merge_counts(keys, np.concatenate([unpack(x.as_buffer(), np.uint64) for x in table["counts"]]))
        return _answers(table, totals[place], ends, int(totals.sum()), int(np.count_nonzero(totals)))

    def pass_on(table: pa.Table, told: pa.Table) -> pa.Table:
        keys, ends = _asked(table)
        found = Totals(told)
        kind = table["kind"][0].as_py()
        place = np.unique(keys, return_inverse=True)[1]
        return _answers(table, found.of(kind).astype(np.uint64)[place], ends, found.seen(kind), found.distinct(kind))

    asked = blocks.groupBy("block").applyInArrow(ask, questions)
    if crews == 1:
        return asked.groupBy("kind", "bucket").applyInArrow(answer, answers)
    asked = asked.withColumn("crew", F.col("block") % crews)
    told = (asked.groupBy("kind", "bucket", "crew").applyInArrow(merge, questions)
            .groupBy("kind", "bucket").applyInArrow(answer, answers).withColumn("wide", F.floor(F.col("bucket") / narrow).cast("int")))
    return asked.groupBy("kind", "bucket", "crew").cogroup(told.groupBy("kind", "wide", "block")).applyInArrow(pass_on, answers)


class Totals:
    """The answers one block got, in the order of its own distinct keys."""

    def __init__(self, table: pa.Table):
        rows = sorted(zip(*(table[c].to_pylist() for c in ("kind", "bucket", "totals", "width", "seen", "distinct"))))
        self._rows = rows

    def of(self, kind: int) -> np.ndarray:
        parts = [unpack(r[2], np.uint64 if r[3] == 8 else np.uint32).astype(np.int64) for r in self._rows if r[0] == kind]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def seen(self, kind: int) -> int:
        return sum(r[4] for r in self._rows if r[0] == kind)

    def distinct(self, kind: int) -> int:
        return sum(r[5] for r in self._rows if r[0] == kind)
