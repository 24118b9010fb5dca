"""Encode and parse gzip-compressed WARC records, and find record boundaries from any offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since WARC requires a target URI.
_NO_URL = "urn:x-unknown"
_READ_BYTES = 2**13
# Upper bound on the size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 2**16


def encode_record(
    name: str,
    original_name: str | None,
    page_id: int | None,
    url: str | None,
    sha1: str,
    payload: bytes | None,
    date: str,
) -> bytes:
    """Encode a response, or a revisit of `original_name` if `payload` is None, as a gzip member.

    Record ids are derived from the names, so a retried task writes identical bytes.
    Spaces and control characters in the URL are percent-encoded.
    """
    target_uri = (
        _NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    )
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if payload is None:
        headers |= {
            "WARC-Refers-To": _record_id(original_name),
            "WARC-Profile": _REVISIT_PROFILE,
        }
        block += _BLANK_LINE
    else:
        block += b"\r\nContent-Length: %d%b%b" % (len(payload), _BLANK_LINE, payload)
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{key}: {value}" for key, value in headers.items())]
    )
    return gzip.compress(
        _BLANK_LINE.join([head.encode(), block, b""]), compresslevel=4, mtime=0
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def records_in_range(source: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Yield the records whose gzip members start in the byte range `[start, end)`.

    The scan continues slightly past `end`. The next split would treat a record shortly before
    corrupt data as a false positive and skip it, so this split has to raise the error.
    """
    first_offset = _find_first_member(source, start, end) if start else 0
    if first_offset is not None:
        lookahead_start = None
        for record in _iter_records(source, first_offset):
            if record["offset"] < end:
                yield record
            else:
                lookahead_start = lookahead_start or record["offset"]
                if record["offset"] > lookahead_start + _MAX_STORED_BLOCK_BYTES:
                    return


def _find_first_member(source: pa.NativeFile, start: int, end: int) -> int | None:
    """Scan the range for gzip magic bytes and return the first valid record offset, if any."""
    for base in range(start, min(end, source.size()), _READ_BYTES):
        data = source.read_at(min(_READ_BYTES, end - base) + len(_GZIP_MAGIC) - 1, base)
        for match in re.finditer(_GZIP_MAGIC, data):
            if _is_record_start(source, base + match.start()):
                return base + match.start()
    return None


def _is_record_start(source: pa.NativeFile, offset: int) -> bool:
    """Check that valid records continue far enough from `offset` to rule out a false positive.

    A payload that is itself an archive is stored uncompressed, so its nested records look valid.
    They never continue past the end of a stored deflate block.
    """
    try:
        for record in _iter_records(source, offset):
            if record["offset"] > offset + _MAX_STORED_BLOCK_BYTES:
                break
    except ValueError:
        return False
    return True


def _iter_records(source: pa.NativeFile, offset: int) -> Iterator[dict]:
    """Yield records from the gzip member at `offset` to the end of the file."""
    file_size = source.size()
    while offset < file_size:
        try:
            content, next_offset = _decompress_member(source, offset)
            if content:
                yield {"offset": offset, **_parse_record(content)}
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"no valid WARC record at offset {offset}: {error}"
            ) from error
        offset = next_offset


def _decompress_member(source: pa.NativeFile, offset: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verify its CRC, and return its content and the next offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        data = source.read_at(max(_READ_BYTES, len(content) // 4), offset)
        if not data:
            raise ValueError("the file ends inside it")
        content += decompressor.decompress(data)
        offset += len(data)
        if not b"WARC/".startswith(content[:5]):
            raise ValueError("it has no version line")
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(content: bytes) -> dict:
    head, _, body = content.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {key.lower(): value.strip(" \t") for key, _, value in fields}
    if missing := _REQUIRED_HEADERS - headers.keys():
        raise ValueError(f"it lacks {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError("the member is not one record of the stated length")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    url = headers.get("warc-target-uri")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": None if url == _NO_URL else url,
        "date": headers["warc-date"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": payload,
    }
