"""Rows that every operator on documents must take: nulls, empty and long texts, repeats and columns with clashing names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, block int, `group` string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = "The quick brown fox jumps over the lazy dog while seven small owls watch from an old oak tree near the river bank"
    texts = [base, base, base.upper(), base + " today", None, "", "  \n\t", "one", "one two three", "...", "42", "naïve café 中文 😀",
             "word " * 20_000, "a-b_c's we'll  THEY'RE\r\n", "<|endoftext|> ends <|endoftext|>", None]
    rows = [(i, t, "en", None, None, "x", 7, "g") for i, t in enumerate(texts)] + [(0, base, None, "s", 1, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
