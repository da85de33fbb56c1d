"""Derivatives of web archives: metadata and plain text for each response.

Every response record gives two new records that refer to it by its id and
carry its address, date and digests: ``metadata`` with the HTTP status and
headers, the title, language and links of the page, and ``conversion`` with its
text. Ids of new records follow from the response's id, so a job that runs
again makes the same records.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

VERSION = b"WARC/1.1"
_KEPT = ["WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID"]
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)|<head\b.*?(?:</head\s*>|(?=<body\b)|\Z)", re.I | re.S)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*(?:>|\Z)", re.I)
_TAGS = re.compile(r"<[a-z/!?][^>]*(?:>|\Z)", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|\Z)", re.I | re.S)
_LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINKS = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, content_type string, "
          "source_headers map<string, string>, source_payload_digest string, block_digest string, block string, record binary")


def digest(data: bytes) -> str:
    """A digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the headers and what follows the empty line. Names keep
    their spelling; a line that starts with white space continues the last."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            headers[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return first, headers, body


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    """A record of an archive file."""
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def plain_text(page: str) -> str:
    """All visible text of a page, a line for each block."""
    text = html.unescape(_TAGS.sub("", _BREAKS.sub("\n", _HIDDEN.sub("", page).replace("\n", " "))))
    return "\n".join(x for line in text.split("\n") if (x := " ".join(line.split())))


def _joined(body: bytes) -> bytes:
    """A body sent in chunks, which may be cut off; others stay."""
    out, at = [], 0
    while size := _CHUNK.match(body, at):
        at = size.end() + int(size[1], 16)
        out.append(body[size.end() : at])
        if at == size.end():
            break
        at += 2
    return b"".join(out) if out else body


def _inflated(body: bytes) -> bytes:
    """A body packed with gzip or deflate, with or without zlib's header; it
    may be cut off. Others stay."""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        out, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(form)
                out.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if out:
            return b"".join(out)
    return body


def _plain(body: bytes, codings: str) -> bytes:
    """``body`` without the codings of a header, the last of which comes off first."""
    undo = {"chunked": _joined, "gzip": _inflated, "x-gzip": _inflated, "deflate": _inflated}
    for name in reversed(codings.lower().split(",")):
        body = undo.get(name.strip(), bytes)(body)
    return body


#: How the names of character sets for pages begin. Python knows others, which are not for text from anywhere.
_CHARSETS = ("ascii", "big5", "cp", "euc", "gb", "hz", "iso2022", "iso8859", "koi8", "mac", "shift", "tis", "utf")


def _decoded(payload: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type)
    try:
        charset = codecs.lookup(named[1]).name if named else "utf-8"
    except LookupError:
        charset = "utf-8"
    return payload.decode(charset if charset.startswith(_CHARSETS) else "utf-8", "replace")


def _metadata(status: str, headers: dict[str, str], page: str, uri: str) -> str:
    title, language = _TITLE.search(page), _LANGUAGE.search(page)
    fields = [("http-status", status), *((f"http-{k.lower()}", v) for k, v in headers.items())]
    if title:
        fields.append(("title", " ".join(html.unescape(title[1]).split())))
    if language:
        fields.append(("language", language[1]))
    for link in dict.fromkeys(a or b or c for a, b, c in _LINKS.findall(page)):
        try:
            fields.append(("outlink", urljoin(uri, html.unescape(link))))
        except ValueError:
            fields.append(("outlink", link))
    return "".join(f"{k}: {v}\r\n" for k, v in fields)


def derivatives(record: bytes) -> list[dict]:
    """The metadata and conversion records of a response record; none for
    records of another type or without an id."""
    version, source, rest = parse_headers(record)
    names = {k.lower(): v for k, v in source.items()}
    record_id = names.get("warc-record-id")
    if not version.startswith("WARC/") or names.get("warc-type") != "response" or not record_id:
        return []
    size = names.get("content-length", "")
    status, headers, payload = parse_headers(rest[: int(size)] if size.isdigit() else rest)
    http = {k.lower(): v for k, v in headers.items()}
    kind = http.get("content-type", "").lower()
    payload = _plain(payload, http.get("transfer-encoding", ""))
    page = _decoded(_plain(payload, http.get("content-encoding", "")), kind)
    textual = not kind or "html" in kind or kind.startswith("text/")
    payload_digest = names.get("warc-payload-digest") or digest(payload)
    out = []
    for name, content_type, text in (
        ("metadata", "application/warc-fields", _metadata(status.partition(" ")[2], headers, page if textual else "", names.get("warc-target-uri", ""))),
        ("conversion", "text/plain; charset=utf-8", plain_text(page) if textual else ""),
    ):
        block = text.encode("utf-8", "replace")
        new_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {name}')}>"
        kept = {k: names[k.lower()] for k in _KEPT if k.lower() in names}
        whole = {"WARC-Type": name, "WARC-Record-ID": new_id, "WARC-Refers-To": record_id, **kept,
                 "WARC-Block-Digest": digest(block), "Content-Type": content_type}
        out.append({
            "warc_type": name, "record_id": new_id, "refers_to": record_id, "target_uri": names.get("warc-target-uri"), "warc_date": names.get("warc-date"),
            "content_type": content_type, "source_headers": list(source.items()), "source_payload_digest": payload_digest,
            "block_digest": whole["WARC-Block-Digest"], "block": text, "record": build_record(whole, block)})
    return out


_ARROW = pa.schema([(x, pa.string()) for x in ("warc_type", "record_id", "refers_to", "target_uri", "warc_date", "content_type")] + [
    ("source_headers", pa.map_(pa.string(), pa.string())), ("source_payload_digest", pa.string()), ("block_digest", pa.string()), ("block", pa.string()), ("record", pa.binary())])


def build_derivatives(responses: DataFrame, column: str = "record") -> DataFrame:
    """A metadata and a conversion record for each response record in a binary
    column. Null and malformed records, and those of other types, give none;
    repeated records give repeated derivatives. Other columns are dropped."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = [x for record in batch.column(0).slice(at, 200) if record.is_valid for x in derivatives(record.as_py())]
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return responses.select(column).mapInArrow(build, SCHEMA)
