"""Web archives of Zstandard frames: one record a frame, with a dictionary shared by the whole file.

An archive begins with a skippable frame that holds the dictionary, so every file can be read by itself. Each WARC record
then has a frame of its own. Pages with equal payloads are stored once: the others become `revisit` records, which name
the record that has the payload.

Spark's text writer puts the frames into the files, as it reaches every store that Spark knows. It ends each row with a
separator, which is chosen to be an empty skippable frame: readers pass over it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.plans.store import fresh_path, write_table
from lexigraph.sources.tables import read_table

#: Skippable frames have one of sixteen magic numbers; dictionaries use this one, separators the first.
SKIPPABLE, DICTIONARY = 0x184D2A50, 0x184D2A5D
SEPARATOR = SKIPPABLE.to_bytes(4, "little") + bytes(4)
#: Bytes of the dictionary, the pages it is made from, and the bytes taken of each. They affect the archives' size only.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_BYTES = 1 << 15, 400, 1 << 13
#: Tasks that decide about the copies of one payload.
SALTS = 256
#: Compressed bytes handed to the decoder at once.
STEP = 1 << 14

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Fields that every record must have.
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


class Record(NamedTuple):
    """One record of an archive. ``payload`` is null for revisits; its size and digest are those of the full payload."""

    record_id: str
    record_type: str
    target_uri: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def _lines(start: str, fields: dict[str, str | int | None]) -> bytes:
    told = [start, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(told).encode() + b"\r\n\r\n"


def encode_record(record: Record, date: str) -> bytes:
    """The bytes of one record. A revisit keeps the page's HTTP header but no payload."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": record.payload_bytes})
    revisit = record.refers_to is not None
    block = http if revisit else http + record.payload
    return _lines("WARC/1.1", {
        "WARC-Type": record.record_type, "WARC-Record-ID": f"<{record.record_id}>", "WARC-Date": date,
        "WARC-Target-URI": record.target_uri, "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None, "WARC-Refers-To": f"<{record.refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def _header(data: bytes, start: bytes) -> tuple[dict[str, str], int]:
    """The fields of a header that begins with ``start``, names in lower case, and where the header ends."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(start) or end < 0:
        raise ValueError(f"no {start.decode()} header")
    fields = {}
    for line in data[:end].decode().split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon or name.lower() in fields:
            raise ValueError(f"bad header line {line!r}")
        fields[name.lower()] = value.strip()
    return fields, end + 4


def decode_record(data: bytes) -> Record:
    """Read one record; raises ``ValueError`` where a header, a length or the payload's digest is wrong."""
    fields, start = _header(data, b"WARC/1.")
    missing = [f for f in REQUIRED if f not in fields]
    if missing:
        raise ValueError(f"record without {missing[0]}")
    block = data[start:-4]
    if int(fields["content-length"]) != len(block) or data[-4:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(block)} bytes instead of {fields['content-length']}")
    http, start = _header(block, b"HTTP/")
    kind, size, payload = fields["warc-type"], int(http["content-length"]), block[start:]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response":
        if len(payload) != size:
            raise ValueError(f"payload of {len(payload)} bytes instead of {size}")
        if payload_digest(payload) != digest:
            raise ValueError(f"payload doesn't have the digest {digest}")
    elif kind != "revisit" or payload or "warc-refers-to" not in fields:
        raise ValueError(f"bad record of type {kind}")
    refers_to = fields["warc-refers-to"].strip("<>") if kind == "revisit" else None
    return Record(fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), refers_to, digest, size,
                  payload if kind == "response" else None)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def skippable(data: bytes, magic: int = DICTIONARY) -> bytes:
    return magic.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data


def read_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """The content of every frame of an archive and the place where it starts.

    The dictionary is taken from the leading skippable frame, where it may itself be compressed. An archive without one
    is read without dictionary; other skippable frames are passed over.
    """
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(archive):
        start, magic = at, int.from_bytes(archive[at : at + 4], "little")
        if magic & ~0xF == SKIPPABLE:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            at += 8 + size
            if at > len(archive):
                raise ValueError(f"skippable frame at {start} is cut short")
            if magic == DICTIONARY and start == 0:
                told = bytes(archive[8:at])
                if told[:4] == zstandard.FRAME_HEADER:
                    told = zstandard.ZstdDecompressor().decompressobj().decompress(told)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(told))
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError(f"frame at {start} is cut short")
            step = archive[at : at + STEP]
            parts.append(frame.decompress(step))
            at += len(step)
        at -= len(frame.unused_data)
        yield start, b"".join(parts)


def make_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for records like ``samples``: trained, or just the samples where they are too few for that."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) or encode_record(Record("", "response", "", None, "", 0, b""), ""))[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``(record_id, target_uri, payload, refers_to)`` rows as archives into the folder ``path``.

    A row that ``refers_to`` another record becomes a revisit of it. Every task writes one archive.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("record_id", "target_uri", F.encode("payload", "UTF-8").alias("payload"), "refers_to")

    def records(batch: pa.RecordBatch) -> Iterator[bytes]:
        for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            # A URI holds no spaces or control characters; others than ASCII are escaped.
            uri = None if uri is None else quote(uri, safe="%/:?#[]@!$&'()*+,;=-._~")
            yield encode_record(Record(record_id, "response" if refers_to is None else "revisit", uri, refers_to,
                                       payload_digest(payload), len(payload), payload), date)

    some = rows.withColumn("payload", F.substring("payload", 1, SAMPLE_BYTES)).limit(SAMPLE_PAGES).toArrow()
    dictionary = make_dictionary([r for b in some.to_batches() for r in records(b)])

    def frames(batches):
        coder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        yield pa.RecordBatch.from_arrays([pa.array([skippable(dictionary)])], ["frame"])
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = [coder.compress(r) for r in records(batch.slice(at, 256))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])

    (rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR.decode()).option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, with the columns of :class:`Record`.

    A task holds one archive in memory, compressed, and one record. Damaged archives raise an error that names the file.
    """
    columns = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
               "payload_bytes long" + ", payload binary" * with_payload)
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (c.split(" ") for c in columns.split(", "))])

    def batch_of(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), schema.types)], schema=schema)

    def decode(batches):
        for batch in batches:
            for name, archive in zip(batch["path"], batch["content"]):
                held, size = [], 0
                try:
                    for start, frame in read_frames(memoryview(archive.as_buffer())):
                        held.append(decode_record(frame)[: len(schema)])
                        size += len(frame)
                        if size > 1 << 22:
                            yield batch_of(held)
                            held, size = [], 0
                except (ValueError, KeyError, zstandard.ZstdError) as error:
                    raise ValueError(f"{name.as_py()}: {error}") from error
                if held:
                    yield batch_of(held)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(decode, columns)


def revisited(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(digest, salt, response)``: for payloads that several pages have, the largest ``page_id`` among these pages.

    The pages of a very common payload are spread over ``SALTS`` keys, each of which gets a row of its own.
    """
    counted = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest", "salt").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages"))
    common = (counted.groupBy("digest").agg(F.max("response").alias("response"), F.sum("pages").alias("pages"))
              .where("pages > 1").select("digest", "response"))
    return counted.select("digest", "salt").join(common, "digest")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``(page_id, url, html)`` into archives in the folder ``path``.

    The payload is the page in UTF-8; a null page counts as empty. Of pages with equal payloads of at least ``least_bytes``
    the one with the largest id gets the payload, and the others become revisits of it. Repeated rows with that id all
    get the payload. Pages without an id have an empty number in their record id.
    """
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
            .withColumn("digest", F.unhex(F.sha1("payload"))).withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS))))
    # Written first, so that Spark knows its size and sends it to the pages where it is small.
    copies = write_table(revisited(rows, least_bytes), "archive_revisits")
    record_id = lambda column: F.concat(F.lit("urn:x-page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    refers_to = F.when(F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id")), record_id("response"))
    found = rows.join(copies, ["digest", "salt"], "left")
    write_archives(found.select(record_id("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
                                F.when(F.octet_length("payload") >= least_bytes, refers_to).alias("refers_to")), path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record of archived pages."""
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = fresh_path(spark, "page_archives")
    archive_pages(read_table(spark, base_dir, "pages"), path)
    return archived_pages(spark, path)
