"""Vectorised splitting of texts into the pre-tokens of byte-level tokenizers.

The split pattern takes English contractions, runs of letters, of digits and of other characters, each with one space
before it, and white space. Here a batch of texts is cut at once by comparing the class of each character with that of its
neighbours. Pre-tokens repeat all the time, so tokenizers handle each distinct one once: ``DistinctPretokens`` remembers
results by hash.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from lexigraph.llm.words import mix, span_hashes, text_slices

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@functools.cache
def _classes() -> np.ndarray:
    """The class of every Unicode character."""
    table = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(name, everything):
            table[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


class Pretokens(NamedTuple):
    """Byte spans of pre-tokens; text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``. ``special`` marks special tokens."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    special: np.ndarray


def _starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Flags of the characters that begin a pre-token. ``first`` flags those that begin a text."""
    kind = _classes()[chars]
    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # White space before other characters gives up its last character: a space joins them, another one stands alone.
    after_space = np.flatnonzero(begins[1:] & ~first[1:] & (kind[:-1] == SPACE)) + 1
    begins[after_space - 1] = True
    begins[after_space[chars[after_space - 1] == ord(" ")]] = False
    quotes = np.flatnonzero(begins & (chars == ord("'")))
    ahead = np.concatenate([chars, np.zeros(3, chars.dtype)])
    alone = np.concatenate([first, np.ones(3, bool)])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for pair in ("re", "ve", "ll"):
        size[(one == ord(pair[0])) & (two == ord(pair[1])) & ~alone[quotes + 2]] = 2
    size[alone[quotes + 1]] = 0
    quotes, size = quotes[size > 0], size[size > 0]
    begins[quotes + 1] = False
    rest = quotes + 1 + size
    rest = rest[rest < len(chars)]
    begins[rest[(kind[rest] == LETTER) & ~first[rest]]] = True
    return begins


def pretokens(texts: pa.Array, special: str | None = None) -> Iterator[Pretokens]:
    """Pre-tokens of every text, a slice of whole texts at a time. Null counts as empty. ``special`` is kept whole."""
    for _, data, offsets in text_slices(texts):
        raw = data.tobytes()
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        places = [m.start() for m in regex.finditer(regex.escape(special.encode()), raw)] if special else []
        places = np.array(places, np.int64)
        owner = np.searchsorted(offsets, places, "right") - 1
        places = places[places + len(special or "") <= offsets[owner + 1]]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = first[places] = first[places + len(special or "")] = True
        starts = at[_starts(chars, first[:-1][at])] if len(chars) else at
        kept = np.zeros(len(starts), bool)
        for place in places:  # a special token is one pre-token, whatever it consists of
            a, b = np.searchsorted(starts, [place, place + len(special)])
            kept[a] = True
            starts[a + 1 : b] = -1
        kept, starts = kept[starts >= 0], starts[starts >= 0]
        yield Pretokens(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts,
                        np.searchsorted(starts, offsets), kept)


class DistinctPretokens:
    """Token ids of pre-tokens, worked out once for each distinct one and kept while there is room.

    ``encode`` gets the bytes of new pre-tokens, one after another, and their offsets; it returns their ids and the offsets
    of those. ``most`` bounds the ids kept; when they are full, all are forgotten.
    """

    SLOTS = 1 << 21

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], most: int = 4_000_000):
        self._encode, self._most = encode, most
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._entry = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32)
        self._ids, self._sizes, self._starts = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int32), np.zeros(1 << 14, np.int64)
        self._held, self._entries = 0, 1

    def look_up(self, found: Pretokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every pre-token where its ids start and how many there are; and the array that holds them."""
        if self._held > self._most:
            self._forget()
        hashes = span_hashes(found.data, found.starts, found.ends, _BYTES) | np.uint64(1)
        slot = (hashes >> np.uint64(40)).astype(np.int64) % self.SLOTS
        missing = np.flatnonzero(self._hashes[slot] != hashes)
        entry = self._entry[slot]
        if len(missing):
            _, where, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[where]
            size = found.ends[new] - found.starts[new]
            offsets = np.concatenate([[0], np.cumsum(size)])
            data = found.data[ragged(found.starts[new], size)]
            ids, id_offsets = self._encode(data, offsets)
            entries = np.arange(self._entries, self._entries + len(new), dtype=np.int32)
            self._hashes[slot[new]], self._entry[slot[new]] = hashes[new], entries
            self._ids = _put(self._ids, self._held, ids)
            self._sizes = _put(self._sizes, self._entries, np.diff(id_offsets))
            self._starts = _put(self._starts, self._entries, self._held + id_offsets[:-1])
            self._held += len(ids)
            self._entries += len(new)
            entry[missing] = entries[place]
        return self._starts[entry], self._sizes[entry].astype(np.int64), self._ids


def _put(held: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
    """``held`` with ``new`` from place ``at`` on, in twice the space when it is full."""
    if at + len(new) > len(held):
        held = np.concatenate([held, np.zeros(max(len(held), len(new)), held.dtype)])
    held[at : at + len(new)] = new
    return held


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i]``, ``starts[i] + 1`` and so on, ``sizes[i]`` of them, for all spans one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
