"""Encode and decode WARC 1.1 records. Each is a separate gzip member, so it can be read by offset and length."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 64 * 1024
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcRecord(NamedTuple):
    """An archived web page. A revisit record holds the original page's digest and id instead of a payload."""

    page_id: int | None
    url: str
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def encode_base32(sha1: bytes) -> str:
    """Encode a digest as Base32, the conventional format in WARC headers."""
    return base64.b32encode(sha1).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL's spaces, control and non-ASCII characters for a header; default to ``about:blank``."""
    return quote(url or "about:blank", safe=string.punctuation)


def encode_info(file_key: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_key),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: varve\r\nformat: WARC File Format 1.1\r\n"
    )


def encode(record: WarcRecord, date: str) -> bytes:
    """Encode a page record. Record ids are deterministic, so a revisit can reference its response without a lookup."""
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(date, record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Varve-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if record.payload is not None:
        http_headers += b"\r\nContent-Length: %d" % len(record.payload)
        return _encode_gzip_member(headers, http_headers + _BLANK_LINE + record.payload)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(
        date, record.refers_to, record.payload_digest
    )
    headers["Varve-Refers-To-Page-ID"] = record.refers_to
    return _encode_gzip_member(headers, http_headers + _BLANK_LINE)


def decode(member: bytes | memoryview) -> WarcRecord:
    """Decode the page in a gzip member. Raises ``ValueError`` if the member, its length or its digest is invalid."""
    ((record, _, _),) = scan_records(BytesIO(member))
    return record


def scan_records(file: BinaryIO) -> Iterator[tuple[WarcRecord, int, int]]:
    """Yield ``(record, offset, length)`` for each response and revisit. Raises ``ValueError`` on corrupt data."""
    offset = 0
    try:
        for length, content in _members(file):
            if record := _parse_record(content):
                yield record, offset, length
            offset += length
    except (zlib.error, KeyError, ValueError) as error:
        raise ValueError(f"damaged WARC record at byte {offset}: {error!r}") from error


def _members(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    data = b""
    while data := data or file.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = 0
        chunks = []
        while not decompressor.eof:
            if not (data := data or file.read(_READ_CHUNK_BYTES)):
                raise ValueError("it is cut off")
            chunks.append(decompressor.decompress(data))
            length = length + len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield length, b"".join(chunks)


def _parse_record(content: bytes) -> WarcRecord | None:
    """Parse a response or revisit; return None for other types. A response's SHA-1 digest is filled in if missing."""
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(headers["content-length"])
    record_type = headers["warc-type"]
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("its gzip member is not exactly one record")
    if record_type not in ("response", "revisit"):
        return None
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    payload = (
        body[:content_length].partition(_BLANK_LINE)[2]
        if record_type == "response"
        else None
    )
    digest = (
        declared_digest
        if payload is None
        else encode_base32(hashlib.sha1(payload).digest())
    )
    if algorithm == "SHA1" and declared_digest != digest:
        raise ValueError("its payload does not match its digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("varve-page-id", "varve-refers-to-page-id")
    )
    return WarcRecord(
        page_id, headers["warc-target-uri"], record_type, digest, refers_to, payload
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )
