"""Token alignment against the two tokenizer libraries and a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexigraph.llm import alignment
from lexigraph.llm.token_counts import TOKENIZER, byte_letters, read_tokenizer

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES)


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The expected columns, text by text and token by token."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=PIECES), byte_letters()
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        ends_a, ends_b = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([i for i, e in zip(a, ends_a) if low < e <= high], [i for i, e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        links, k = [], 0
        for i, end in enumerate(ends_a):
            while k < len(b) and ends_b[k] - len(b_bytes[k]) < end:
                links.append((a[i], b[k]))
                k += 1
            k -= ends_b[k - 1] > end
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(told.encode()).hexdigest() if a else ""))
        counts.update(links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), told)
            for a, b, g, links, told in rows]


def test_alignment_of_odd_texts(spark, odd_docs):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "'", "ll", "re", "the", "under", "standing", "é", "中", "😀", "12", "<s>", "</s>", "<0x41>", "ﬁ",
             "<|endoftext|>", "a" * 30, " " * 40, "=" * 33, " ", "é"]
    made = [(1000 + i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for i in range(1500)]
    made += [(5000, "a▁b"), (5001, "▁"), (5002, " " * 3001), (5003, "ab" * 2000 + " x"), (5004, "x "), (5005, " ")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    told = docs.collect()
    with open(PIECES, "rb") as file:
        found = alignment.align_tokenizers(docs, read_tokenizer(None), file.read(), block_bytes=5000).collect()
    expected = sorted((r.doc_id, *x) for r, x in zip(told, plain_alignment([r.text for r in told])))
    assert sorted(tuple(r) for r in found) == expected


def test_no_documents(no_docs):
    with open(PIECES, "rb") as file:
        assert alignment.align_tokenizers(no_docs, read_tokenizer(None), file.read()).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_groups_end_at_all_common_cuts(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 200, 5)
    ends = np.cumsum(sizes)
    a, b = (np.union1d(ends, rng.choice(np.arange(1, ends[-1] + 1), rng.integers(0, ends[-1]))) for _ in "ab")
    texts = [np.concatenate([[0], np.searchsorted(x, ends, "right")]) for x in (a, b)]
    found_a, found_b = alignment.common_groups(a, b, *texts)
    common = np.intersect1d(a, b)
    assert (a[found_a - 1] == common).all() and (b[found_b - 1] == common).all()
