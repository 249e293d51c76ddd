"""WARC derivatives: metadata and plain text of archived web responses.

Each response record gives a ``metadata`` record (its headers, title and links
as JSON) and a ``conversion`` record (its plain text).  Both refer to the
response by id, keep its target and date, and name its payload digest.  Bodies are
decoded as their headers say.  Images, archives and other bodies that are no text
have a ``metadata`` record only.

Pages are read in one pass from front to back, whatever their markup, so the time for
a page grows with its length.
"""

from __future__ import annotations

import base64
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = (
    "record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, "
    "date string, payload_digest string, block_digest string, record binary"
)
TAG_START = re.compile(r"<(?:(!--)|(/?)([a-zA-Z!?][a-zA-Z0-9-]*))")
HREF = re.compile(r"""(?i)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
HIDDEN = {"script", "style", "noscript", "template", "title"}
BREAKS = {
    "p", "br", "div", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "section",
    "article", "header", "footer", "nav", "pre",
}
TEXT_TYPES = re.compile(r"(?i)\s*(?:text/|application/(?:[\w.-]+\+)?(?:xml|json)\b)")
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w-]+)")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


Headers = list[tuple[str, str]]


def _headers(lines: bytes) -> tuple[str, Headers]:
    """The first line, and the named fields after it in order; a name may repeat."""
    first, *rest = lines.decode("utf-8", "replace").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in rest) if k]


def _field(headers: Headers, name: str) -> str:
    return next((v for k, v in headers if k.lower() == name.lower()), "")


def _unchunked(body: bytes) -> bytes:
    """The body without the sizes between its chunks; what is cut off is left out."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
    return b"".join(parts)


def decoded_body(http: Headers, body: bytes) -> bytes | None:
    """The body as its type describes it, or None where that can't be told.

    Archives often keep the encoding headers of bodies that they have decoded
    themselves, so a body is only decoded if it looks encoded.
    """
    if "chunked" in _field(http, "Transfer-Encoding").lower() and re.match(rb"[0-9a-fA-F]+[ ;\r]", body):
        body = _unchunked(body)
    coding = _field(http, "Content-Encoding").lower().strip()
    if coding in ("gzip", "x-gzip") and body[:2] == b"\x1f\x8b" or coding == "deflate":
        for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                return zlib.decompressobj(window).decompress(body)
            except zlib.error:
                continue
        return None
    return None if coding in ("br", "zstd", "compress") else body


def write_record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """A WARC/1.0 record; empty headers are left out."""
    fields = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items() if v)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text with one line for each block element, title and links.

    An element or comment that is never closed hides nothing.
    """
    parts: list[str] = []
    links: list[str] = []
    title, at, unclosed = None, 0, set()
    while tag := TAG_START.search(page, at):
        parts.append(page[at : tag.start()])
        comment, closing, name = tag[1], tag[2], (tag[3] or "").lower()
        end = page.find("-->" if comment else ">", tag.end()) if comment not in unclosed else -1
        if end < 0:
            if not comment:
                at = tag.start()
                break
            # None further on is closed either, so it is not looked for again.
            unclosed.add(comment)
            at = tag.end()
            continue
        at = end + (3 if comment else 1)
        if name == "a" and (link := HREF.search(page, tag.end(), at)):
            links.append(html.unescape(link[1] or link[2] or link[3] or ""))
        if name in BREAKS:
            parts.append("\n")
        if comment or name in HIDDEN:
            parts.append(" ")
        if name in HIDDEN and not closing and name not in unclosed:
            close = re.compile(rf"(?i)</{name}\b").search(page, at)
            if not close:
                unclosed.add(name)
                continue
            if name == "title" and title is None:
                title = html.unescape(" ".join(page[at : close.start()].split()))
            at = close.start()
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line), title, links


def _page(http: Headers, payload: bytes) -> str:
    found = CHARSET.search(_field(http, "Content-Type")) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The metadata record of one response record and, for text, its conversion.

    Null, broken and other records give none.
    """
    head, gap, rest = (record or b"").partition(b"\r\n\r\n")
    version, source = _headers(head)
    if not gap or not version.startswith("WARC/") or _field(source, "WARC-Type") != "response":
        return []
    length = _field(source, "Content-Length")
    block = rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http_head, _, payload = block.partition(b"\r\n\r\n")
    status, http = _headers(http_head)
    target = _field(source, "WARC-Target-URI")
    payload_digest = _field(source, "WARC-Payload-Digest") or digest(payload)
    body = decoded_body(http, payload)
    is_text = body is not None and TEXT_TYPES.match(_field(http, "Content-Type") or "text/html")
    text, title, links = read_page(_page(http, body)) if is_text else (None, None, [])
    about = {
        "source": source,
        "response": {"status": status, "headers": http},
        "title": title,
        "links": [_absolute(target, link) for link in links],
    }
    blocks = {"metadata": ("application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace"))}
    if text is not None:
        blocks["conversion"] = ("text/plain", text.encode("utf-8", "replace"))
    refers_to = _field(source, "WARC-Record-ID")
    known = refers_to or digest(record)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{known} {kind}')}>" for kind in blocks}
    out = []
    for kind, (content_type, data) in blocks.items():
        row = {
            "record_id": ids[kind],
            "record_type": kind,
            "refers_to": refers_to,
            "concurrent_to": ids.get("conversion" if kind == "metadata" else "metadata", ""),
            "target_uri": target,
            "date": _field(source, "WARC-Date"),
            "payload_digest": payload_digest,
            "block_digest": digest(data),
        }
        headers = {
            "WARC-Record-ID": row["record_id"],
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": row["concurrent_to"],
            "WARC-Target-URI": target,
            "WARC-Date": row["date"],
            "WARC-Payload-Digest": payload_digest,
            "WARC-Block-Digest": row["block_digest"],
            "Content-Type": content_type,
        }
        out.append(row | {"record": write_record(kind, headers, data)})
    return out


def _absolute(target: str, link: str) -> str:
    try:
        return urljoin(target, link)
    except ValueError:
        return link


def derivatives(responses: DataFrame) -> DataFrame:
    """Up to two records for each response in ``responses(record)``, whole WARC records.

    In the metadata, headers are name and value pairs in their order, repeated names
    included.  Null and broken records and those of other types give no rows;
    repeated ones give repeated rows.  An empty table gives no rows.  Very long pages are
    read whole.  Other columns are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for record in batch["record"].to_pylist() for x in derive(record)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return responses.select("record").mapInArrow(build, SCHEMA)


_ARROW = pa.schema([(f.split()[0], pa.binary() if "binary" in f else pa.string()) for f in SCHEMA.split(", ")])
