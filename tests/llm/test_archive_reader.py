"""Records as other programs write them, and the digests of written pages.  All records are made up for the tests."""

import base64
import hashlib

import pytest

from fareway.llm.warc import archive_pages, decode_record

RECORD = (
    "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-Id:<urn:a>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    "WARC-Concurrent-To: <urn:b>\r\nWARC-Concurrent-To: <urn:c>\r\nX-Own: 1\r\nContent-length:  21\r\n\r\n"
    "HTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
).encode()


def test_other_spellings_are_read():
    record = decode_record(RECORD)
    assert record.headers["WARC-Type"] == "response" and record.headers["WARC-Record-ID"] == "<urn:a>"
    assert record.headers["WARC-Concurrent-To"] == "<urn:b> <urn:c>" and record.headers["X-Own"] == "1"
    assert record.block.endswith(b"\r\n\r\nhi")


@pytest.mark.parametrize(
    "before, after, message",
    [
        (b"WARC/1.0", b"WARC/9.0", "not a WARC"),
        (b"X-Own", b"WARC-DATE", "repeated"),
        (b"X-Own: 1", b"X-Own", "malformed"),
        (b"WARC-Date", b"X-Date", "missing"),
        (b":  21", b": 22", "Content-Length"),
        (b"X-Own: 1", b"WARC-Payload-Digest: sha1:AAAA", "digest"),
    ],
)
def test_broken_records_are_refused(before, after, message):
    with pytest.raises(ValueError, match=message):
        decode_record(RECORD.replace(before, after))


def test_pages_come_back_with_size_and_digest(spark):
    html = [None, "", "<p>é</p>", "<p>中文</p>\r\n\r\n", "x" * 100_000, "<p>é</p>"]
    pages = spark.createDataFrame([(k, f"u{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    for row in archive_pages(pages).collect():
        body = (html[row.page_id] or "").encode()
        assert row.payload_bytes == len(body)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
