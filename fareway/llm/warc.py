"""WARC archives in the Zstandard form: one frame per record, one dictionary.

An archive may begin with a skippable frame that holds the dictionary of all
its records.  Each record is a frame of its own, so a reader decodes one at a
time and checks its version, headers, lengths and digest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.frames import settled
from fareway.session import fresh_dir

DICTIONARY_FRAME = 0x184D2A5D
VERSION = b"WARC/1.1"
READABLE_VERSIONS = (b"WARC/1.0", VERSION)
REQUIRED_HEADERS = ("WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length")
#: By lower case, the names that this module looks for; archives may spell them with other capitals.
HEADER_NAMES = {n.lower(): n for n in (*REQUIRED_HEADERS, "WARC-Payload-Digest", "WARC-Refers-To", "WARC-Target-URI", "WARC-Concurrent-To")}
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 128 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 500
READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in (headers | {"Content-Length": str(len(block))}).items())]
    return b"\r\n".join([*lines, b"", block, b"", b""])


def decode_record(data: bytes) -> Record:
    """The record in one frame; raises ValueError where it breaks the format."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or version not in READABLE_VERSIONS:
        raise ValueError(f"not a WARC/1.0 or WARC/1.1 record: {data[:40]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        name, value = HEADER_NAMES.get(name.lower(), name), value.strip()
        if name == "WARC-Concurrent-To" and name in headers:  # the one header that may be repeated
            value = f"{headers.pop(name)} {value}"
        if not colon or name in headers:
            raise ValueError(f"malformed or repeated header: {line!r}")
        headers[name] = value
    if missing := set(REQUIRED_HEADERS) - headers.keys():
        raise ValueError(f"missing headers: {sorted(missing)}")
    size = headers["Content-Length"]
    if not size.isdecimal() or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {size}, the record holds {len(rest) - 4} bytes")
    record = Record(headers, rest[:-4])
    labelled = headers.get("WARC-Payload-Digest", "")
    if headers["WARC-Type"] == "response" and labelled.startswith("sha1:") and labelled != f"sha1:{digest(payload(record))}":
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't have its digest")
    return record


def payload(record: Record) -> bytes:
    """What follows the HTTP headers of a response."""
    return record.block.partition(b"\r\n\r\n")[2]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; empty where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


class ArchiveWriter:
    """Writes records to a stream, after the dictionary if there is one."""

    def __init__(self, out: BinaryIO, dictionary: bytes = b""):
        self.out, self.bytes = out, 0
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        self.compressor = zstandard.ZstdCompressor(write_checksum=True, **shared)
        if dictionary:
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)

    def write(self, headers: dict[str, str], block: bytes) -> None:
        self._put(self.compressor.compress(encode_record(headers, block)))


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one frame at a time; raises ValueError if it is cut off."""
    data = source.read(8)
    shared = {}
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise ValueError("the archive ends inside its dictionary")
        if dictionary[:4] == zstandard.FRAME_HEADER:  # a dictionary may itself be compressed
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        shared["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
        data = b""
    decompressor = zstandard.ZstdDecompressor(**shared)
    while data := data or source.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ValueError(f"unreadable frame: {error}") from error
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield decode_record(b"".join(parts))


def page_uri(page_id: int | None, row: int) -> str:
    """A record's identity: the page, and its row as pages may repeat."""
    return f"<urn:page:{'' if page_id is None else page_id}:{row}>"


def page_of(uri: str) -> int | None:
    found = uri.split(":")[2]
    return int(found) if found else None


def plan_records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """`pages` as `row`, `page_id`, `url`, `html`, `first_id` and `first_row`.

    The last two name the record that holds the same payload, null where that is
    the page's own: of equal payloads the one with the largest `page_id` (null
    smallest), then the first row.  Payloads under `least_bytes` stand alone.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        html.alias("html"),
        F.sha2(html, 256).alias("content"),
        F.octet_length(html).alias("size"),
    )
    best = F.max(F.struct(F.col("page_id").isNotNull(), F.col("page_id").alias("id"), (-F.col("row")).alias("at"))).alias("best")
    shared = (
        rows.where(F.col("size") >= least_bytes)
        .groupBy("content")
        .agg(best, F.count(F.lit(1)).alias("uses"))
        .where("uses > 1")
        .select("content", F.col("best.id").alias("first_id"), (-F.col("best.at")).alias("first_row"))
    )
    revisits = rows.where(F.col("size") >= least_bytes).select("row", "content").join(shared, "content").where("row != first_row")
    return rows.drop("content", "size").join(revisits.drop("content"), "row", "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes the pages to archives below `folder`; returns their `path` and `records`.

    Tasks write under names of their own, and only the archives of tasks that
    ended well are listed, so a repeated task leaves no double records.
    """
    sample = [r.html.encode() for r in pages.select("html").where("html IS NOT NULL").limit(SAMPLE_PAGES).collect()]
    dictionary = train_dictionary([s[:READ_BYTES] for s in sample])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def headers(row: dict, body: bytes) -> dict[str, str]:
        first = row["first_row"]
        common = {
            "WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": page_uri(row["page_id"], row["row"]),
            "WARC-Date": date,
            "WARC-Target-URI": quote(row["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": f"sha1:{digest(body)}",
            "Payload-Length": str(len(body)),
            "Content-Type": "application/http; msgtype=response",
        }
        if first is None:
            return common
        return common | {"WARC-Refers-To": page_uri(row["first_id"], first), "WARC-Profile": SAME_PAYLOAD}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        rows = (row for batch in batches for at in range(0, batch.num_rows, 256) for row in batch.slice(at, 256).to_pylist())
        row = next(rows, None)
        while row:
            name, records = f"{uuid.uuid4().hex}.warc.zst", 0
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                archive = ArchiveWriter(out, dictionary)
                while row and archive.bytes < ARCHIVE_BYTES:
                    body = row["html"].encode()
                    archive.write(headers(row, body), HTTP_HEAD + (body if row["first_row"] is None else b""))
                    records += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return settled(plan_records(pages, least_bytes).mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives named by `path`.

    Returns `page_id`, `url`, `payload_bytes`, `payload_digest`, `record_type`,
    `refers_to` and `html` (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)
                with store.open_input_stream(name, compression=None) as source:
                    rows, size = [], 0
                    for record in read_archive(source):
                        h = record.headers
                        own = h["WARC-Type"] == "response"
                        rows.append(
                            {
                                "page_id": page_of(h["WARC-Record-ID"]),
                                "url": h["WARC-Target-URI"],
                                "payload_bytes": int(h["Payload-Length"]),
                                "payload_digest": h["WARC-Payload-Digest"].removeprefix("sha1:"),
                                "record_type": h["WARC-Type"],
                                "refers_to": None if own else page_of(h["WARC-Refers-To"]),
                                "html": payload(record).decode() if own else None,
                            }
                        )
                        size += len(record.block)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    fields = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(read, fields)


SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("html", pa.string()),
    ]
)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Writes all pages to archives in the shared work folder and reads them back.

    A null `html` is an empty payload, a null `url` becomes `about:blank`, and
    repeated rows get records of their own; an empty table gives no rows.
    """
    return read_archives(write_archives(pages, fresh_dir(pages.sparkSession, "archives"), least_bytes))
