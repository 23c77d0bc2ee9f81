"""Aligning the tokens of two tokenizers, and how often the corpus pairs each token of one with each of the other.

Both tokenizers cut the same bytes. Where they cut at the same place, the text falls into groups that can be looked at by
themselves. The common cuts are found by divide and conquer: of the first tokenizer's cuts in an interval, the one nearest
to the middle that the second has too, found by bisection, divides it into two; an interval without a common cut is a
group. All intervals of many texts are divided at the same time.

Tokens are linked when their bytes overlap. How often each pair of ids is linked in the whole corpus takes a second pass:
documents are handled in blocks, a block lists each of its pairs once, and the totals come back to it in that order.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.corpus_counts import pack, unpack
from lexigraph.llm.pretokens import DistinctPretokens, Pretokens, pretokens, ragged
from lexigraph.llm.token_counts import byte_letters, encoder, read_tokenizer
from lexigraph.llm.words import text_slices
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table

#: The second tokenizer's file.
PIECES = "piece_bpe_32k.model"
#: Text bytes in a block of documents. A longer text makes a larger block.
BLOCK_BYTES = 2 << 20
#: Rows of a batch that are handled at once, which bounds the memory beside the block's.
ROWS = 1000

_SPACE = "▁"
#: Stands for the tokens of a stretch of text that its pieces don't give back.
_LOST = -1


class ByteTokens:
    """The byte-level tokenizer: ids of texts and how many bytes each id stands for."""

    def __init__(self, content: str):
        self.merges, self.known = encoder(content)
        known = byte_letters()
        self.sizes = np.ones(1 << 17, np.int64)
        self.sizes[self.merges.byte_ids[list(known.values())]] = 1
        pending = self.merges.pairs >= 0
        # A merge is listed after those that make its parts.
        for slot in np.flatnonzero(pending)[np.argsort(self.merges.ranks[pending])]:
            left, right = self.merges.pairs[slot] >> 32, self.merges.pairs[slot] & 0xFFFFFFFF
            self.sizes[self.merges.merged[slot]] = self.sizes[left] + self.sizes[right]

    def encode(self, found: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pre-tokens one after another, and how many each text has."""
        return _flat(self.known, found)


class PieceTokens:
    """The tokenizer of pieces, which puts a space before a text. Equal stretches between spaces are encoded once.

    No piece reaches from a word over the space after it, so a text can be cut before each run of spaces.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in self.pieces):
            raise ValueError("tokenizers whose pieces reach over several words are not supported")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode()
                      for i, p in enumerate(self.pieces)]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.known = DistinctPretokens(self._encode)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        runs = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        found = self.model.encode([r[1:].decode() for r in runs], num_threads=1)
        alone = [self.model.piece_to_id(_SPACE)]
        found = [alone if r == b" " else ids for r, ids in zip(runs, found)]
        found = [ids if b"".join([self.bytes[i] for i in ids]) == r else [_LOST] for r, ids in zip(runs, found)]
        return np.array([i for ids in found for i in ids], np.int64), np.concatenate([[0], np.cumsum([len(x) for x in found])])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that each begin with a space, one text after another, and how many each text has."""
        space = data == ord(" ")
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        return _flat(self.known, Pretokens(data, starts, ends, np.searchsorted(starts, offsets), np.zeros(len(starts), bool)))


def _flat(known: DistinctPretokens, found: Pretokens) -> tuple[np.ndarray, np.ndarray]:
    start, size, ids = known.look_up(found)
    return ids[ragged(start, size)].astype(np.int64), np.diff(np.concatenate([[0], np.cumsum(size)])[found.offsets])


@functools.lru_cache(1)
def tokenizers(first: str, second: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers, kept while a Python worker lives."""
    return ByteTokens(first), PieceTokens(second)


def common_groups(a: np.ndarray, b: np.ndarray, a_texts: np.ndarray, b_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups of aligned tokens end: the number of tokens of each side up to there.

    ``a`` and ``b`` are the rising ends of all tokens, and ``a_texts`` and ``b_texts`` the places of the texts among them.
    """
    low_a, high_a, low_b, high_b = a_texts[:-1], a_texts[1:], b_texts[:-1], b_texts[1:]
    some = high_a > low_a
    low_a, high_a, low_b, high_b = low_a[some], high_a[some], low_b[some], high_b[some]
    reach, done = np.zeros(len(low_a), np.int64), []
    while len(low_a):
        whole = (high_a - low_a == 1) | (high_b - low_b == 1)
        done.append((high_a[whole], high_b[whole]))
        low_a, high_a, low_b, high_b, reach = (x[~whole] for x in (low_a, high_a, low_b, high_b, reach))
        if not len(low_a):
            break
        # Cuts inside an interval follow all its tokens but the last. Those up to ``reach`` from the middle are looked up.
        middle = (low_a + high_a - 2) // 2
        first, last = np.maximum(low_a, middle - reach), np.minimum(high_a - 2, middle + reach)
        size = last - first + 1
        tried = ragged(first, size)
        place = np.searchsorted(b, a[tried])
        far = np.abs(tried - np.repeat(middle, size)) << 32 | np.arange(len(tried))
        far[b[place] != a[tried]] = 1 << 62
        best = np.minimum.reduceat(far, np.cumsum(size) - size)
        cut = best < 1 << 62
        leaf = ~cut & (first == low_a) & (last == high_a - 2)
        done.append((high_a[leaf], high_b[leaf]))
        open_ = ~cut & ~leaf
        at = best[cut] & 0xFFFFFFFF
        at_a, at_b = tried[at] + 1, place[at] + 1
        low_a, high_a, low_b, high_b, reach = (np.concatenate(x) for x in (
            (low_a[cut], at_a, low_a[open_]), (at_a, high_a[cut], high_a[open_]),
            (low_b[cut], at_b, low_b[open_]), (at_b, high_b[cut], high_b[open_]),
            (np.zeros(2 * len(at), np.int64), 2 * reach[open_] + 1)))
    if not done:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate([x[0] for x in done])), np.sort(np.concatenate([x[1] for x in done]))


def _digits(count: int) -> np.ndarray:
    """For every number below ``count`` its decimal digits, then zeros; the last column stays free."""
    numbers = np.array([str(i) for i in range(count)], "S")
    table = np.zeros((count, numbers.itemsize + 1), np.uint8)
    table[:, :-1] = numbers.view(np.uint8).reshape(count, -1)
    return table


_DIGITS = _digits(1 << 17)


def write_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text like ``a1,a2|b1;``, and the place in it where each group begins, and the last one ends."""
    group_a = np.searchsorted(ends_a, np.arange(len(a)), "right")
    group_b = np.searchsorted(ends_b, np.arange(len(b)), "right")
    place_a = np.arange(len(a)) + np.concatenate([[0], ends_b])[group_a]
    place_b = np.arange(len(b)) + ends_a[group_b]
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    mark[place_a[ends_a - 1]], mark[place_b[ends_b - 1]] = ord("|"), ord(";")
    letters = _DIGITS[ids]
    size = np.count_nonzero(letters, axis=1)
    letters[np.arange(len(ids)), size] = mark
    return letters[letters > 0], np.concatenate([[0], np.cumsum(size + 1)])[np.concatenate([[0], ends_a + ends_b])]


class Aligned(NamedTuple):
    """Aligned texts: counts of each text, its groups' hash, and the linked pairs of ids, one text after another."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    links: np.ndarray


def align(data: np.ndarray, offsets: np.ndarray, found: Pretokens, first: ByteTokens, second: PieceTokens) -> Aligned:
    """Align texts that each begin with a space. Those of one byte, and those that the pieces don't give back, have no tokens."""
    (a, n_a), (b, n_b) = first.encode(found), second.encode(data, offsets)
    text_b = np.repeat(np.arange(len(n_b)), n_b)
    kept = np.diff(offsets) > 1
    kept[text_b[b == _LOST]] = False
    a, b = a[np.repeat(kept, n_a)], b[kept[text_b]]
    n_a, n_b = n_a * kept, n_b * kept
    texts_a, texts_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
    at_a, at_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    ends_a, ends_b = common_groups(at_a, at_b, texts_a, texts_b)
    cuts = np.searchsorted(ends_a, texts_a, "right")
    told, begins = write_groups(a, b, ends_a, ends_b)
    raw, begins = told.tobytes(), begins[cuts]
    groups = [hashlib.sha256(raw[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(begins[:-1], begins[1:])]
    # Between two neighbouring cuts of either side lies one link.
    pieces = np.sort(np.concatenate([at_a, at_b]), kind="stable")
    pieces = pieces[np.diff(pieces, append=-1) != 0]
    links = a[np.searchsorted(at_a, pieces)] << 32 | b[np.searchsorted(at_b, pieces)]
    n_groups = np.diff(cuts)
    return Aligned(n_a, n_b, n_groups, n_a + n_b - n_groups, groups, links)


_BLOCKS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
           "pairs array<long>, counts array<long>")


def aligned_blocks(docs: DataFrame, first: str, second: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A row per document and one per block. A block's row lists its distinct pairs and their counts, the most frequent
    first; ``links`` are a document's places in that list."""
    shared = docs.sparkSession.sparkContext.broadcast((first, second))
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}.get(t, pa.list_(pa.int64())))
                        for n, t in (c.split(" ") for c in _BLOCKS.split(", "))])

    def finish(block: int, ids: list, parts: list[Aligned]) -> Iterator[pa.RecordBatch]:
        pairs, place, counts = np.unique(np.concatenate([p.links for p in parts]), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        n_a, n_b, n_groups, n_links = (np.concatenate([p[k] for p in parts]) for k in range(4))
        ends = np.cumsum(n_links)
        links = [pack(x) for x in np.split(rank[place], ends[:-1])]
        size = len(ends)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(size, block)), pa.concat_arrays(ids), *map(pa.array, (n_a, n_b, n_groups, n_links)),
            pa.array([g for p in parts for g in p.groups], pa.string()), pa.array(links, pa.binary()),
            pa.nulls(size, schema.types[-1]), pa.nulls(size, schema.types[-1])], schema=schema)
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), *[pa.nulls(1, t) for t in schema.types[1:-2]],
            *[pa.ListArray.from_arrays([0, len(order)], pa.array(x[order])) for x in (pairs, counts)]], schema=schema)

    def run(batches):
        one, two = tokenizers(*shared.value)
        block, held, ids, parts = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            spaced = pc.binary_join_element_wise(" ", pc.fill_null(batch["text"], ""), "")
            for (row, data, offsets), found in zip(text_slices(spaced), pretokens(spaced)):
                ids.append(batch["doc_id"].slice(row, len(offsets) - 1))
                parts.append(align(data, offsets, found, one, two))
                held += len(data)
                if held >= block_bytes:
                    yield from finish(block, ids, parts)
                    block, held, ids, parts = block + 1, 0, [], []
        if parts:
            yield from finish(block, ids, parts)

    return docs.select("doc_id", "text").mapInArrow(run, _BLOCKS)


def _rate(key: tuple, docs: pa.Table, rated: pa.Table) -> pa.Table:
    """Add up the totals of each document's links."""
    count, best = np.zeros(len(rated), np.int64), np.zeros(len(rated), np.int64)
    count[rated["place"].to_numpy()], best[rated["place"].to_numpy()] = rated["count"].to_numpy(), rated["best"].to_numpy()
    links = [unpack(x.as_buffer(), np.uint32) for x in docs["links"]]
    sums = [pa.array([int(of[x].sum()) for x in links], pa.int64()) for of in (best, count)]
    return pa.table([*[docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], *sums, docs["groups_sha256"]],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, first: str, second: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document.

    ``first`` is the content of a byte-level tokenizer's file, which reads a space before the text, and ``second`` that of
    a piece tokenizer, which adds it itself. Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``: tokens of each, groups between common cuts, pairs of overlapping tokens, how many of these pairs are
    the second id's commonest in the corpus (ties included), the sum of the pairs' corpus-wide counts, and the hash of the
    groups written as ``a1,a2|b1;a3|b2``. Null and empty texts, and those that the pieces don't give back byte for byte,
    have zeros and an empty hash. Repeated rows are counted and returned each; other columns are ignored.
    """
    found = write_table(aligned_blocks(docs, first, second, block_bytes), "token_alignment")
    held = (found.where("pairs is not null")
            .select(F.col("block").alias("asked"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "held"))
            .select("asked", "place", F.col("held.pairs").alias("pair"), F.col("held.counts").alias("count")))
    totals = write_table(held.groupBy("pair").agg(F.sum("count").alias("count")), "token_pairs")
    piece = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF).cast("long")).alias("piece")
    most = totals.groupBy(piece).agg(F.max("count").alias("most"))
    rated = totals.select("pair", piece, "count").join(most, "piece").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    answers = held.drop("count").join(rated, "pair").select("asked", "place", "count", "best")
    return (found.where("pairs is null").drop("pairs", "counts").groupBy("block").cogroup(answers.groupBy("asked"))
            .applyInArrow(_rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                 "groups_sha256 string"))


def document_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return align_tokenizers(read_table(spark, base_dir, "documents"), read_tokenizer(tokenizer_dir), file.read())
