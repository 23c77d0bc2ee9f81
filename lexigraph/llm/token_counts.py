"""Counting byte-pair tokens by merging many pre-tokens at once.

A tokenizer of this kind starts from the bytes of a pre-token and keeps joining the neighbouring pair that stands first in
its list of merges. Here the symbols of a whole batch of pre-tokens lie in one array. In each round every pre-token finds
its own first-ranked pair and joins it wherever it stands; the rounds end when no pair is left, and the symbols that
survive are the tokens.
"""

from __future__ import annotations

import functools
import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexigraph.llm.pretokens import DistinctPretokens, pretokens
from lexigraph.sources.tables import read_table

#: File of the tokenizer in the folder of tokenizers.
TOKENIZER = "byte_bpe_50k.json"
#: Tokens that a document may have before it is flagged.
LIMIT = 1024

_NONE = np.int64(1 << 40)
#: Places of the hash table of merges: a power of two well above their number.
_SLOTS = 1 << 17


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in tokenizer files: visible characters for themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Merges(NamedTuple):
    """The merges as a hash table from a pair of ids to its rank and the id that it becomes; and the ids of single bytes."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    special: str | None
    special_id: int

    @classmethod
    def read(cls, content: str) -> Merges:
        """From the content of a tokenizer file."""
        told = json.loads(content)
        ids = told["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        if 2 * len(merges) > _SLOTS:
            raise ValueError(f"more than {_SLOTS // 2} merges")
        pairs, ranks, merged = np.full(_SLOTS, -1), np.full(_SLOTS, _NONE), np.zeros(_SLOTS, np.int64)
        for rank, (left, right) in enumerate(merges):
            pair = ids[left] << 32 | ids[right]
            slot = int(_slot(np.array([pair]))[0])
            while pairs[slot] >= 0:
                slot = (slot + 1) % _SLOTS
            pairs[slot], ranks[slot], merged[slot] = pair, rank, ids[left + right]
        byte_ids = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            byte_ids[byte] = ids[letter]
        special = [t for t in told.get("added_tokens", []) if t["special"]]
        if len(special) > 1:
            raise ValueError("tokenizers with several special tokens are not supported")
        return cls(pairs, ranks, merged, byte_ids, *([special[0]["content"], special[0]["id"]] if special else [None, -1]))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of every pair; a pair without a merge ranks last."""
        pair = left << 32 | right
        slot = _slot(pair)
        open_ = np.flatnonzero((self.pairs[slot] != pair) & (self.pairs[slot] >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % _SLOTS
            now = self.pairs[slot[open_]]
            open_ = open_[(now != pair[open_]) & (now >= 0)]
        return np.where(self.pairs[slot] == pair, self.ranks[slot], _NONE), self.merged[slot]


def _slot(pair: np.ndarray) -> np.ndarray:
    return ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)


def merge_all(merges: Merges, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every sequence of bytes and their offsets. Merges each sequence's first-ranked pair, round by round."""
    count = len(offsets) - 1
    symbols, owner = merges.byte_ids[data], np.repeat(np.arange(count), np.diff(offsets))
    rank, joined = merges.find(symbols[:-1], symbols[1:]) if len(symbols) else (np.zeros(0, np.int64),) * 2
    rank[owner[1:] != owner[:-1]] = _NONE
    done_owner, done_place, done_symbol = [], [], []
    place = np.arange(len(symbols))
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        rank = np.append(rank, _NONE)
        best = np.minimum.reduceat(rank, starts)
        sizes = np.diff(np.append(starts, len(symbols)))
        finished = np.repeat(best == _NONE, sizes)
        done_owner.append(owner[finished])
        done_place.append(place[finished])
        done_symbol.append(symbols[finished])
        hit = np.flatnonzero((rank == np.repeat(best, sizes)) & ~finished)
        # In a run like "aaa" the pairs overlap: the first, third and so on are joined.
        if len(hit) > 1:
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            nth = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[nth % 2 == 0]
        symbols[hit] = joined[hit]
        stays = ~finished
        stays[hit + 1] = False
        touched = np.zeros(len(symbols), bool)
        touched[hit] = True
        symbols, owner, place, rank, touched = (x[stays] for x in (symbols, owner, place, rank, touched))
        joined = np.append(joined, 0)[stays][:-1]
        if not len(symbols):
            break
        rank = rank[:-1]
        again = np.flatnonzero(touched[:-1] | touched[1:])
        rank[again], joined[again] = merges.find(symbols[again], symbols[again + 1])
        rank[owner[1:] != owner[:-1]] = _NONE
    if not done_place:
        return np.zeros(0, np.int64), np.zeros(count + 1, np.int64)
    order = np.argsort(np.concatenate(done_place), kind="stable")
    sizes = np.bincount(np.concatenate(done_owner), minlength=count)
    return np.concatenate(done_symbol)[order], np.concatenate([[0], np.cumsum(sizes)])


@functools.lru_cache(1)
def encoder(content: str) -> tuple[Merges, DistinctPretokens]:
    """The merges of a tokenizer file and a memory of encoded pre-tokens, kept while a Python worker lives."""
    merges = Merges.read(content)
    return merges, DistinctPretokens(functools.partial(merge_all, merges))


def read_tokenizer(tokenizer_dir: str | None, name: str = TOKENIZER) -> str:
    """The content of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every document, with the tokenizer file's content given.

    The tokenizer's special token counts as one token where a text spells it out; none are added. A null text counts as
    empty, which has no tokens. Repeated rows are returned each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches):
        merges, known = encoder(shared.value)
        for batch in batches:
            sizes, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found in pretokens(batch["text"], merges.special):
                _, size, _ = known.look_up(found)
                size[found.special] = 1
                total = np.concatenate([[0], np.cumsum(size)])[found.offsets]
                tokens.append(np.diff(total))
                sizes.append(np.diff(np.append(found.starts, len(found.data))[found.offsets]))
            n_tokens = np.concatenate(tokens)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(sizes)), pa.array(n_tokens),
                                              pa.array(n_tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read_table(spark, base_dir, "documents"), read_tokenizer(tokenizer_dir))
