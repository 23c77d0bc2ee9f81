"""Packing documents into as few training sequences of one length as possible, by bin completion.

Documents longer than a sequence are cut into full sequences and a rest. The rests are dealt into groups of a few thousand,
and each group is packed on its own, so a group costs one part-filled sequence at most.

Best-fit packing gives a first solution. If that has more sequences than the pieces' total length asks for, a
branch-and-bound search completes one sequence at a time around the longest piece left. It tries the undominated fillings
of the room beside that piece, fullest first: those in which no piece can be swapped for a longer one that still fits. A
branch ends when the room wasted so far rules out a better solution than the best one known.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.pretokens import pretokens, ragged
from lexigraph.llm.token_counts import encoder, read_tokenizer
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table

#: Tokens in a sequence, and the id that ends each document.
LENGTH, END = 1024, 2
#: Pieces packed together, on average.
GROUP = 8192
#: For one sequence, the search branches into all fillings that it finds, until it has this many without waste or has
#: looked at this many in all.
BRANCHES, TRIES = 10, 200
#: Sequences completed in a search: at least this many, and this many for each one of the first solution.
LEAST_EFFORT, EFFORT = 1000, 2


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the pieces of every document's token ids.

    A document of more than ``length`` ids is cut so that all pieces but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        merges, known = encoder(shared.value)
        for batch in batches:
            docs_before = 0
            for found in pretokens(batch["text"], merges.special):
                starts, sizes, ids = known.look_up(found)
                if found.special.any():
                    ids = np.append(ids, merges.special_id)
                    starts[found.special], sizes[found.special] = len(ids) - 1, 1
                bounds = np.concatenate([[0], np.cumsum(sizes)])[found.offsets]
                count = len(bounds) - 1
                all_ids = np.insert(ids[ragged(starts, sizes)], bounds[1:], end).astype("<u4")
                bounds = bounds + np.arange(count + 1)
                size = np.diff(bounds)
                pieces = -(-size // length)
                doc = np.repeat(np.arange(count), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                rest = (size - (pieces - 1) * length)[doc]
                start = np.where(piece == 0, 0, rest + (piece - 1) * length)
                own = np.where(piece == 0, rest, length)
                first = bounds[doc] + start
                sums = [zlib.crc32(all_ids[a : a + n]) for a, n in zip(first.tolist(), own.tolist())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc + docs_before)), pa.array(piece, pa.int32()),
                                                  pa.array(start), pa.array(own), pa.array(sums, pa.int64())],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
                docs_before += count

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Supply:
    """Pieces still to be packed, by length. The bits of ``there`` say which lengths are left."""

    def __init__(self, lengths: np.ndarray, room: int):
        self.counts = np.bincount(lengths, minlength=room + 1).tolist()
        self.there = sum(1 << n for n, count in enumerate(self.counts) if count)

    def longest(self, most: int) -> int:
        """The longest piece of ``most`` tokens or fewer, 0 if there is none."""
        return max(0, (self.there & ((1 << (most + 1)) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        """The shortest piece left."""
        return (self.there & -self.there).bit_length() - 1

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.there ^= 1 << length

    def give(self, length: int) -> None:
        if not self.counts[length]:
            self.there |= 1 << length
        self.counts[length] += 1


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Pack pieces from the longest to the shortest, each into the fullest sequence that takes it."""
    open_: list[list[list[int]]] = [[] for _ in range(room + 1)]  # sequences by the room they have left
    there, packed = 0, []
    for length in np.sort(lengths)[::-1].tolist():
        fits = there >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            sequence = open_[left].pop()
            if not open_[left]:
                there ^= 1 << left
        else:
            left, sequence = room, []
            packed.append(sequence)
        sequence.append(length)
        left -= length
        open_[left].append(sequence)
        there |= 1 << left
    return packed


def fillings(supply: _Supply, room: int, branches: int = BRANCHES, tries: int = TRIES) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, the fullest first, and of equally full ones those with longer pieces.

    Fillings are made from the longest pieces down. A shorter piece only takes the place of a longer one where it makes room
    for another piece. The search ends with ``branches`` fillings that leave no room, or after ``tries`` fillings.
    """
    found: dict[tuple[int, ...], int] = {}
    chosen: list[int] = []
    full, piece = 0, supply.longest(room)
    for _ in range(tries):
        while piece:
            supply.take(piece)
            chosen.append(piece)
            room -= piece
            piece = supply.longest(min(piece, room))
        if not room or all(supply.longest(x + room) <= x for x in set(chosen)):
            full += not room and tuple(chosen) not in found
            found[tuple(chosen)] = room
        if full >= branches:
            break
        while chosen and not piece:
            last = chosen.pop()
            supply.give(last)
            room += last
            piece = supply.longest(min(last - 1, room - supply.shortest()))
        if not piece:
            break
    for last in chosen:
        supply.give(last)
    return sorted(found, key=lambda x: (found[x], len(x)))


def complete_bins(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Pack pieces into few sequences: best fit first, then a bounded search for a solution with fewer."""
    best = best_fit(lengths, room)
    total = int(lengths.sum())
    least = -(-total // room)
    supply, left, steps = _Supply(lengths, room), len(lengths), LEAST_EFFORT + EFFORT * len(best)
    packed: list[list[int]] = []
    branches: list[list[tuple[int, ...]]] = []
    wasted = 0
    while len(best) > least and steps > 0:
        steps -= 1
        # One sequence fewer than the best solution must hold everything, whatever the rest of the search does.
        if left and wasted <= (len(best) - 1) * room - total:
            longest = supply.longest(room)
            supply.take(longest)
            branches.append([(longest, *x) for x in fillings(supply, room - longest)][::-1])
            supply.give(longest)
        else:
            if not left and len(packed) < len(best):
                best = [list(x) for x in packed]
            while branches and not branches[-1]:
                branches.pop()
                if packed:
                    wasted, left = _undo(supply, packed, room, wasted, left)
            if not branches:
                break
            if len(packed) == len(branches):
                wasted, left = _undo(supply, packed, room, wasted, left)
        chosen = branches[-1].pop()
        for length in chosen:
            supply.take(length)
        packed.append(list(chosen))
        wasted, left = wasted + room - sum(chosen), left - len(chosen)
    if not left and len(packed) < len(best):
        best = packed
    return best


def _undo(supply: _Supply, packed: list[list[int]], room: int, wasted: int, left: int) -> tuple[int, int]:
    last = packed.pop()
    for length in last:
        supply.give(length)
    return wasted - room + sum(last), left + len(last)


def pack_pieces(pieces: DataFrame, room: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that holds each one, and its place there.

    ``length`` must lie between 1 and ``room``; full pieces need no packing. ``pieces`` is read twice.
    """

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        next_ = np.searchsorted(lengths, np.arange(room + 2)).tolist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, held in enumerate(complete_bins(lengths, room)):
            at = 0
            for length in held:
                row = next_[length]
                next_[length] += 1
                sequence[row], offset[row] = k, at
                at += length
        base = table["group"][0].as_py() << 32
        return table.drop(["group"]).append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))

    rests = pieces.where(F.col("length") < room)
    groups = rests.count() // group + 1
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = (rests.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
              .groupBy("group").applyInArrow(pack, f"{kinds}, sequence_id long, offset long"))
    full = (pieces.where(F.col("length") == room)
            .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens, each document closed by the id ``end``.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, a row per piece: its number and first token
    within the document, its length, the checksum of its ids, and its place. A null text counts as empty and takes one
    token. Repeated rows are packed each; other columns are ignored. ``tokenizer`` is the content of a tokenizer file, by
    default that of the file in ``TOKENIZER_DIR``.
    """
    pieces = token_pieces(docs, tokenizer or read_tokenizer(None), length, end)
    return pack_pieces(write_table(pieces, "packing/pieces"), length)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
