"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_PLACEHOLDER_URI = "about:invalid"
_RECORD_END = b"\r\n\r\n"
_GZIP_FIRST_BYTE = b"\x1f"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(record: Mapping) -> bytes:
    """Serialize a response with its payload, or a revisit with only HTTP headers and a reference to its original."""
    block = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": _encode_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
    }
    if record["record_type"] == REVISIT:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record["original"]["record_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(record["original"]["url"]),
            "WARC-Refers-To-Date": record["date"],
            "WARC-Truncated": "length",
        }
    else:
        block += record["payload"]
    fields |= {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _RECORD_END


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield responses and revisits from a plain or gzipped archive, raising ``ValueError`` if it is malformed.

    ``chunks`` is consumed lazily and may be split at arbitrary byte boundaries.
    Response digests are computed from the payload; revisit digests are read from the header.
    """
    raw = io.BufferedReader(_ChunkedStream(chunks))
    stream = gzip.GzipFile(fileobj=raw) if raw.peek(1)[:1] == _GZIP_FIRST_BYTE else raw
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:20]!r}")
        fields = _read_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", ""))))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"record {fields.get('warc-record-id')} is not as long as it says"
            )
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _build_record(fields, block)


class _ChunkedStream(io.RawIOBase):
    """A readable stream backed by an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(chunk))
        buffer[:n_bytes], self._rest = chunk[:n_bytes], chunk[n_bytes:]
        return n_bytes


def _build_record(fields: Mapping[str, str], block: BinaryIO) -> dict:
    if fields.get("content-type", "").startswith("application/http"):
        block.readline()
        _read_fields(block)
    payload = block.read() if fields["warc-type"] == RESPONSE else None
    header_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    url = fields.get("warc-target-uri", _PLACEHOLDER_URI).strip("<>")
    page_id = fields.get("warc-page-id")
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == _PLACEHOLDER_URI else url,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "original_id": fields.get("warc-refers-to"),
        "payload_digest": header_digest if payload is None else digest(payload),
        "payload": payload,
    }


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else _PLACEHOLDER_URI


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _RECORD_END


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
