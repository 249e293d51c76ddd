"""WARC derivatives: headers, encoded bodies, types without text, and broken markup.  All records are made up."""

import gzip
import json
import time
import zlib

import pytest

from candela.llm import warc

SOURCE = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/b"}
PAGE = "<title>Ü</title><p>one<p>two é".encode()


def derived(headers, body):
    block = b"HTTP/1.1 200 OK\r\n" + headers.encode() + b"\r\n\r\n" + body
    return {row["record_type"]: row for row in warc.derive(warc.write_record("response", SOURCE, block))}


def text_of(rows):
    return rows["conversion"]["record"].split(b"\r\n\r\n")[1].decode() if "conversion" in rows else None


def test_repeated_headers_stay():
    rows = derived("Set-Cookie: a=1\r\nX: y\r\nSet-Cookie: b=2", PAGE)
    about = json.loads(rows["metadata"]["record"].split(b"\r\n\r\n")[1])
    assert about["response"]["headers"] == [["Set-Cookie", "a=1"], ["X", "y"], ["Set-Cookie", "b=2"]]
    assert ["WARC-Record-ID", "<urn:uuid:1>"] in about["source"]


def chunked(body):
    parts = [body[i : i + 7] for i in range(0, len(body), 7)]
    return b"".join(b"%x;q=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize(
    "headers,body",
    [
        ("Content-Encoding: gzip", gzip.compress(PAGE)),
        ("Content-Encoding: deflate", zlib.compress(PAGE)),
        ("Content-Encoding: deflate", zlib.compress(PAGE)[2:-4]),
        ("Transfer-Encoding: chunked", chunked(PAGE)),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE))),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", PAGE),  # decoded by the archive
        ("Content-Type: application/xhtml+xml", PAGE),
    ],
)
def test_bodies_are_decoded(headers, body):
    assert text_of(derived(headers, body)) == "one\ntwo é"


@pytest.mark.parametrize("headers", ["Content-Type: image/png", "Content-Type: application/pdf", "Content-Encoding: br"])
def test_no_text_from_other_bodies(headers):
    rows = derived(headers, b"\x89PNG\r\n\x1a\n\0\0")
    assert list(rows) == ["metadata"] and rows["metadata"]["concurrent_to"] == ""


def test_broken_markup_hides_nothing_and_takes_no_longer():
    assert warc.read_page("<script>a<p>b<!-- c <title>d <a href=e>f</a") == ("a\nb c d f</a", None, ["e"])
    for unit in ("<script ", "<script>", "<!-- ", "<a href=", "<title>", "<", "&lt;a "):
        begin = time.process_time()
        warc.read_page(unit * (1_000_000 // len(unit)))
        assert time.process_time() - begin < 3


def test_no_responses(spark):
    assert warc.derivatives(spark.createDataFrame([], "record binary")).collect() == []
