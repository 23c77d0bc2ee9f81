"""Text readers: line numbers and ids do not depend on how files are split."""

from __future__ import annotations

import os

from lexigraph.sources import text_files as TF


def _write(path: str, lines: list[str]) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_line_numbers_do_not_depend_on_split_size(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "messages")
    os.makedirs(folder)
    # Made-up labelled lines, with odd rows: an empty text, a third field, a bare label, quotes.
    first = [f"ham\tmessage number {i} \"quoted\"" for i in range(3000)] + ["spam\t", "ham\ta\tb", "ham"]
    second = [f"spam\tsecond file line {i}" for i in range(2000)]
    _write(os.path.join(folder, "part-a.txt"), first)
    _write(os.path.join(folder, "part-b.txt"), second)

    def read(max_bytes: str):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            return sorted(tuple(r) for r in TF.read_labeled_text(spark, folder).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    small_splits = read("4096")
    one_split = read("134217728")
    assert small_splits == one_split
    kept = [line.split("\t") for line in first + second]
    expected = sorted((i, f[0], f[1]) for i, f in enumerate(kept) if len(f) == 2)
    assert small_splits == expected


def test_book_files_number_lines_from_one(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books", "book_id=7")
    os.makedirs(folder)
    # A made-up book: a blank line, trailing spaces and a carriage return stay part of the line.
    lines = ["CHAPTER ONE", "", "Orla walked  ", "to the sea.\r", "  indented"]
    _write(os.path.join(folder, "part-0.txt"), lines)
    got = sorted(tuple(r) for r in TF.read_book_files(spark, os.path.join(scratch_dir, "books")).collect())
    assert got == [(7, i + 1, line) for i, line in enumerate(lines)]
