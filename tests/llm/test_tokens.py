"""Tokenizers against the libraries that define them, and packing against its rules."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lexigraph.llm import packing, token_counts, transducer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts(spark, odd_docs):
    """The odd rows and made-up texts of pieces that tokenizers treat in special ways."""
    rng = random.Random(3)
    parts = ["'", "'s", "'ll", "re", " ", "  ", "\n", "\t", "1", "²", "é", "中", "!", "--", "aaa", "the", "😀", "\u0085", "<|endoftext|>"]
    made = [(1000 + i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for i in range(2000)]
    # Words of two letters whose running sums are the same, though they differ.
    for power in (10, 11, 12):
        word = "".join("ab"[i.bit_count() % 2] for i in range(1 << power))
        made.append((5000 + power, f" {word} {word.translate(str.maketrans('ab', 'ba'))}"))
    return odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))


@pytest.fixture(scope="module")
def library_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    rows = texts.collect()
    return {r.doc_id: (r.text or "", e.ids) for r, e in zip(rows, tokenizer.encode_batch([r.text or "" for r in rows],
                                                                                      add_special_tokens=False))}


def test_token_counts_are_the_librarys(texts, library_ids):
    found = token_counts.count_tokens(texts, token_counts.read_tokenizer(None)).collect()
    assert len(found) == texts.count()
    for r in found:
        text, ids = library_ids[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), len(ids), len(ids) > 1024)


def test_transducer_encodes_like_the_library_and_decodes_back(texts):
    content = token_counts.read_tokenizer(None, transducer.RANKS)
    ranks = {token: i for i, token in enumerate(transducer.read_ranks(content))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = {r.doc_id: (r.text or "", library.encode_ordinary(r.text or "")) for r in texts.collect()}
    for r in transducer.encode_texts(texts, content).collect():
        assert (r.decoded, r.ids) == wanted[r.doc_id]
    for r in transducer.encode_digests(texts, content).collect():
        text, ids = wanted[r.doc_id]
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_characters_cut_between_parts_are_decoded_whole():
    data = "aé中😀".encode() * 3
    for size in range(1, 6):
        stream = transducer.Utf8Stream()
        assert "".join(stream.feed(data[k : k + size]) for k in range(0, len(data), size)) + stream.close() == data.decode()
    broken = transducer.Utf8Stream()
    assert broken.feed(b"a\xe4\xb8") + broken.close() == "a�"


def test_pieces_hold_the_librarys_ids_and_fill_sequences_without_gaps(texts, library_ids):
    table = packing.pack_documents(texts.dropDuplicates(["doc_id"])).toPandas().sort_values(["doc_id", "piece"])
    assert set(table.doc_id) == set(library_ids)
    for doc_id, own in table.groupby("doc_id"):
        ids = np.array(library_ids[doc_id][1] + [packing.END], "<u4")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == packing.LENGTH).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    placed = table.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id").length.cumsum()
    assert (filled - placed.length == placed.offset).all() and filled.max() <= packing.LENGTH


def test_bin_completion_finds_packings_that_best_fit_misses():
    # Made so that the pieces fill four sequences exactly, while best fit needs five.
    lengths = np.array([6, 4, 5, 5, 7, 3, 4, 3, 3])
    assert lengths.sum() == 40
    packed = packing.complete_bins(lengths, 10)
    assert len(packed) == 4 and sorted(n for s in packed for n in s) == sorted(lengths)
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(0, 60))
        packed = packing.complete_bins(lengths, 100)
        assert sorted(n for s in packed for n in s) == sorted(lengths) and all(sum(s) <= 100 for s in packed)
        assert len(packed) <= len(packing.best_fit(lengths, 100))


def fewest_sequences(lengths, room):
    """Try every place for every piece."""
    best = len(lengths)

    def place(k, free):
        nonlocal best
        if len(free) < best and k == len(lengths):
            best = len(free)
        elif len(free) < best:
            for i in {left: i for i, left in enumerate(free) if left >= lengths[k]}.values():
                place(k + 1, free[:i] + [free[i] - lengths[k]] + free[i + 1 :])
            place(k + 1, [*free, room - lengths[k]])

    place(0, [])
    return best


def test_small_packings_have_as_few_sequences_as_an_exhaustive_search():
    rng = np.random.default_rng(6)
    best_fit_missed = 0
    for i in range(600):
        low, high = ((10, 60), (15, 50), (20, 45), (5, 40))[i % 4]
        lengths = np.sort(rng.integers(low, high, rng.integers(1, 14)))[::-1]
        fewest = fewest_sequences(lengths.tolist(), 100)
        assert len(packing.complete_bins(lengths, 100)) == fewest
        best_fit_missed += len(packing.best_fit(lengths, 100)) > fewest
    assert best_fit_missed > 20


def test_search_beats_best_fit_on_many_short_pieces():
    lengths = np.random.default_rng(0).integers(100, 301, 8192)
    bound = -(-int(lengths.sum()) // 1024)
    assert len(packing.complete_bins(lengths, 1024)) <= bound + 5 < len(packing.best_fit(lengths, 1024))


def test_empty_tables_give_empty_results(no_docs):
    assert packing.pack_documents(no_docs).count() == 0
    assert token_counts.count_tokens(no_docs, token_counts.read_tokenizer(None)).count() == 0
