"""Web archives (WARC) compressed with zstandard: written with shared payloads stored once, and read back.

An archive starts with a skippable frame that holds the compression
dictionary; each record is a frame of its own, so readers can start at any
record and hold one at a time.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import python_ready, seeded_position, stored
from paysentry.session import new_run_dir

DICTIONARY_FRAME, COMPRESSED = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
CAPTURED = "2026-01-01T00:00:00Z"
#: Payloads shorter than this are always stored, as a reference would save little.
SHARED_FROM = 1000
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 28
#: Bounds of the sample that the dictionary is trained on, and its size.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 16_384, 1 << 16

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string, problem string")
_RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string()]


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system (local, HDFS or an object store) that a full path names, and the path there."""
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that only refers to the page that has it."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    name = lambda page: f"<urn:page:{'unknown' if page is None else page}>"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
               "WARC-Date": CAPTURED, "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
               "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": name(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORDS`` from one whole record; raises ValueError if its headers or lengths are wrong."""
    def fields(head: bytes, first: bytes) -> dict[str, str]:
        lines = head.split(b"\r\n")
        if not lines[0].startswith(first):
            raise ValueError(f"starts with {lines[0][:20]!r}")
        pairs = [line.decode().partition(":") for line in lines[1:]]
        return {key.lower(): value.strip() for key, _, value in pairs}

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    head, parted, rest = record.partition(b"\r\n\r\n")
    warc = fields(head, b"WARC/1.")
    for needed in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if needed not in warc:
            raise ValueError(f"lacks {needed}")
    if not parted or len(rest) != int(warc["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"has {len(rest) - 4} bytes, not {warc['content-length']}")
    head, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(fields(head, b"HTTP/")["content-length"])
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    if warc["warc-type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("has a payload that differs from its length or digest")
    return (page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
            page(warc.get("warc-refers-to")), payload if warc["warc-type"] == "response" else None, length, digest, None)


def iterate_frames(file, block: int = 1 << 20) -> Iterator[bytes]:
    """The contents of each frame of a zstandard archive, one at a time, using its leading dictionary."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        content = file.read(struct.unpack("<I", data[4:])[0])
        if content.startswith(COMPRESSED):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = reader.decompressobj(), []
    while data or (data := file.read(block)):
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, reader.decompressobj(), []
    if parts:
        raise zstandard.ZstdError("the last frame is cut short")


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded, seeded sample of pages; raw samples if they are too few to train on."""
    picked = pages.select("page_id").dropna().orderBy(seeded_position(3, "page_id"), "page_id").limit(SAMPLE_PAGES)
    rows = (pages.select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_CHARS).alias("html"))
            .join(F.broadcast(picked.distinct()), "page_id").orderBy("page_id", "html").limit(SAMPLE_PAGES).collect())
    samples = [format_record(r.page_id, r.url, r.html.encode(), "00" * 20, None) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return (b"".join(samples) or format_record(None, None, b"", "00" * 20, None))[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str, shared_from: int = SHARED_FROM) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the archives' paths and record counts.

    Of pages with the same payload of at least ``shared_from`` bytes, those with the largest page_id are stored
    and the others refer to it.  Null html is an empty payload and a null url ``about:blank``.  An archive that a
    lost task left behind is never listed.  An empty table gives no archives; other columns are ignored.
    """
    python_ready(pages.sparkSession)
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", content.alias("payload"), F.sha1(content).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= shared_from).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1"))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    dictionary = train_dictionary(pages)

    def write(batches):
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        store, root = open_store(folder)
        store.create_dir(root)
        listed, out = [], None
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    listed.append([f"{folder}/{name}", 0])
                out.write(compressor.compress(format_record(*(value.as_py() for value in row))))
                listed[-1][1] += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*listed)], names=["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose ``path`` is listed, in the columns of ``RECORDS``.

    Revisits have no payload, but the length and digest of the one they refer to.  A record with wrong headers,
    lengths or digest has only a ``problem``; a frame that cannot be decoded ends its archive with one.
    """
    python_ready(archives.sparkSession)

    def records(path: str) -> Iterator[tuple]:
        store, at = open_store(path)
        with store.open_input_stream(at, compression=None) as file:
            try:
                for record in iterate_frames(file):
                    try:
                        yield parse_record(record)
                    except (ValueError, KeyError) as error:
                        yield (*[None] * 7, f"{path}: {error}")
            except zstandard.ZstdError as error:
                yield (*[None] * 7, f"{path}: {error}")

    def read(batches):
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in records(path):
                    rows.append(row)
                    held += len(row[4] or b"")
                    if len(rows) == 2000 or held > 1 << 24:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), _RECORD_TYPES)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), _RECORD_TYPES)], names=names)

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives on the cluster's shared storage."""
    return new_run_dir(spark, "archives")
