"""Vectorised words of Arrow text columns: every word of a batch as one 64-bit hash.

Word operators compare, count and join words but never need to print them, so a word is carried as a hash of its
bytes, with A-Z lower-cased. The hash is a polynomial over the word's bytes, read off running sums, so a batch of
texts costs a few NumPy passes over its bytes and no Python work per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. A longer text is handled alone.
SLICE_BYTES = 1 << 18

#: Words of more bytes get a cryptographic hash, as long words can be made up to have the same running sums.
LONG_WORD = 64

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags marking the bytes in the given inclusive ranges as separators."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: White space between words: the space and the control characters tab to carriage return.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but letters and digits.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their high bits can pick a bucket."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in rising order. Sorting hashes is many times as fast as looking each up in a table."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(lower + np.uint64(1))


_VALUES = _byte_values()
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


class Words(NamedTuple):
    """The words of some texts in order. Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts: ``(first row, UTF-8 bytes, offsets)``; null counts as empty.

    Arrow keeps the memory of earlier batches for itself. It is given back here, as Python workers outlive their tasks.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags, where a run never crosses a text's end."""
    size = len(inside)
    before, after = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    before[1:] = inside
    after[:size] = inside
    before[offsets] = False
    opens = np.flatnonzero(inside & ~before[:size])
    after[offsets] = False
    closes = np.flatnonzero(inside & ~after[1:]) + 1
    return opens, closes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Hash of each byte span ``starts[i]`` to ``ends[i]``; equal bytes give equal hashes wherever they stand."""
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        told = values[data[starts[i] : ends[i]]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(told, digest_size=8).digest(), "little")
    return hashes


def words(texts: pa.Array, separator: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Words]]:
    """Words of every text, a slice of whole texts at a time: ``(first row, words)``."""
    for row, data, offsets in text_slices(texts, slice_bytes):
        starts, ends = edges(~separator[data], offsets)
        yield row, Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def word_hash(word: str) -> int:
    """The hash that ``words`` gives to this single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of all but its last word and that word's hash."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's offsets; a shorter text is one shingle, an empty one none."""
    counts = np.diff(found.offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(found.offsets[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    hashes = found.hashes[first]
    short = np.repeat(np.where(counts < size, counts, size), runs)
    for k in range(1, size):
        there = short > k
        if there.all():
            hashes = chain(hashes, found.hashes[first + k])
        else:
            hashes[there] = chain(hashes[there], found.hashes[first[there] + k])
    return hashes, offsets
