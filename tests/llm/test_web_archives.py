"""Web archives: round trips, the copies of a payload, and archives that are damaged or made by others."""

from __future__ import annotations

import base64
import glob
import hashlib
import random

import pytest
import zstandard

from lexigraph.llm import web_archives as W

SCHEMA = "page_id long, url string, html string, digest string, payload int"


def expected(rows: list[tuple], least_bytes: int = 0) -> list[tuple]:
    payloads = [(r[0], (r[2] or "").encode()) for r in rows]
    largest = {}
    for page_id, payload in payloads:
        if len(payload) >= least_bytes:
            largest[payload] = max(largest.get(payload, page_id), page_id)
    out = []
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        to = largest.get(payload, page_id)
        out.append((page_id, len(payload), digest, "response" if to == page_id else "revisit", None if to == page_id else to))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = ["<html>one</html>", "", None, "é 中 😀 \0\r\n\r\nWARC/1.1\r\n", "x" * 300_000, W.SEPARATOR.decode() * 3]
    return [(i, rng.choice([None, "https://a.example/x y\n?q=é", "http://b.example/"]),
             rng.choice(texts) if i % 3 else f"<p>page {i}</p>" * rng.randint(1, 200), "d", 1) for i in range(600)]


@pytest.mark.parametrize("least_bytes", [0, 17])
def test_pages_come_back(spark, scratch_dir, rows, least_bytes):
    path = f"{scratch_dir}/archives"
    W.archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path, least_bytes)
    assert sorted((tuple(r) for r in W.archived_pages(spark, path).collect()), key=repr) == expected(rows, least_bytes)
    html = {f"urn:x-page:{r[0]}": r[2] or "" for r in rows}
    for r in W.read_archives(spark, path).where("payload is not null").collect():
        assert r.payload.decode() == html[r.record_id]


def test_each_archive_is_complete_and_has_its_dictionary_first(spark, scratch_dir, rows):
    path = f"{scratch_dir}/archives"
    W.archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    for name in glob.glob(f"{path}/part-*"):
        with open(name, "rb") as file:
            data = file.read()
        size = int.from_bytes(data[4:8], "little")
        assert int.from_bytes(data[:4], "little") == W.DICTIONARY
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        with decoder.stream_reader(data, read_across_frames=True) as reader:
            assert reader.read() == b"".join(frame for _, frame in W.read_frames(memoryview(data)))


def test_odd_rows(spark, scratch_dir):
    odd = [(5, None, "a", None, None), (5, None, "a", None, None), (4, None, "a", None, None), (None, None, "a", None, None),
           (None, None, None, None, None)]
    W.archive_pages(spark.createDataFrame(odd, SCHEMA), f"{scratch_dir}/odd")
    found = sorted(((r.page_id, r.record_type, r.refers_to) for r in W.archived_pages(spark, f"{scratch_dir}/odd").collect()), key=repr)
    assert found == [(4, "revisit", 5), (5, "response", None), (5, "response", None), (None, "response", None), (None, "revisit", 5)]
    W.archive_pages(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert W.archived_pages(spark, f"{scratch_dir}/none").count() == 0


def test_archives_of_others():
    record = W.encode_record(W.Record("urn:x:1", "response", None, None, W.payload_digest(b"hi"), 2, b"hi"), "2026-01-01T00:00:00Z")
    plain = zstandard.ZstdCompressor().compress(record)
    assert [W.decode_record(r).payload for _, r in W.read_frames(memoryview(plain * 2))] == [b"hi", b"hi"]
    told = zstandard.ZstdCompressionDict(record, zstandard.DICT_TYPE_RAWCONTENT)
    frame = zstandard.ZstdCompressor(dict_data=told, write_content_size=False).compress(record)
    archive = W.skippable(zstandard.ZstdCompressor().compress(record)) + frame + W.skippable(b"note", W.SKIPPABLE + 3) + frame
    assert [r for _, r in W.read_frames(memoryview(archive))] == [record, record]


@pytest.mark.parametrize("old, new", [
    (b"Content-Length: 70", b"Content-Length: 71"), (b"WARC/1.1", b"XARC/1.1"), (b"WARC-Date: ", b"WARC-Dote: "),
    (b"hello", b"hallo"), (b"Content-Length: 5", b"Content-Length: 6"), (b"response\r\nWARC-R", b"revisit\r\nWARC-R"),
    (b"\r\n\r\n", b"\r\n")])
def test_damaged_records_are_refused(old, new):
    """The record is damaged on purpose."""
    good = W.encode_record(W.Record("urn:x:1", "response", None, None, W.payload_digest(b"hello"), 5, b"hello"), "2026-01-01T00:00:00Z")
    size = int(good.split(b"Content-Length: ")[1].split(b"\r\n")[0])
    good = good if size == 70 else good
    bad = good.replace(old.replace(b"70", str(size).encode()), new.replace(b"71", str(size + 1).encode()))
    assert bad != good and W.decode_record(good).payload == b"hello"
    with pytest.raises(ValueError):
        W.decode_record(bad)


def test_a_damaged_archive_is_named(spark, scratch_dir):
    """The archive is cut short on purpose."""
    frame = zstandard.ZstdCompressor().compress(b"x" * 100)
    with open(f"{scratch_dir}/cut.warc.zst", "wb") as file:
        file.write(frame[:-2])
    with pytest.raises(Exception, match="cut.warc.zst.*cut short"):
        W.read_archives(spark, scratch_dir).collect()
