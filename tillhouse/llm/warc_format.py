"""Serialize and parse WARC 1.1 records (ISO 28500), stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or digests. Later records are still readable."""


@dataclass
class Record:
    """The WARC record at byte ``offset``, with lowercase header names and any parse ``error``."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(digest_field: str) -> bytes:
    """Decode an ``algorithm:value`` digest field whose value is base32 or hex."""
    algorithm, _, value = digest_field.partition(":")
    if len(value) == 2 * _hasher(algorithm).digest_size and not value.endswith("="):
        return bytes.fromhex(value)
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _hasher(algorithm: str, content: bytes = b""):
    return hashlib.new(algorithm.replace("-", ""), content, usedforsecurity=False)


def build_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def build_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip one record, adding the block's length and digest to its header."""
    digest = format_digest(_hasher("sha1", block).digest())
    framing = {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    record = build_header_block("WARC/1.1", {**fields, **framing}) + block + BLANK_LINE
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding one in memory at a time.

    A corrupt record has an ``error`` and no payload. If decompression fails, reading resumes at the
    next gzip header. The stream only needs to be seekable for that recovery.
    """
    reader = _GzipMemberReader(stream)
    while reader.open_next():
        record = Record(reader.offset)
        try:
            try:
                _populate_record(record, reader)
            except CorruptRecordError as error:
                record.error = str(error)
                reader.skip_rest()
        except (zlib.error, EOFError) as error:
            record.error = f"the member can't be decompressed: {error}"
            reader.seek_next_header()
        yield record


def _populate_record(record: Record, reader: _GzipMemberReader) -> None:
    buffer = bytearray()
    while (header_end := buffer.find(BLANK_LINE)) < 0:
        if len(buffer) > _MAX_HEADER_BYTES or not (chunk := reader.read(_READ_BYTES)):
            raise CorruptRecordError("the header has no end")
        buffer += chunk
    if not buffer.startswith(b"WARC/1."):
        raise CorruptRecordError("the member is not a WARC record")
    record.headers = _parse_fields(buffer[:header_end])

    raw_length = record.headers.get("content-length", "")
    if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19):
        raise CorruptRecordError("Content-Length is missing or not a number")
    length = int(raw_length)
    body = bytes(buffer[header_end + len(BLANK_LINE) :])
    # Read one extra byte to detect trailing data in the gzip member.
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise CorruptRecordError("the member doesn't end where Content-Length says")

    block = payload = body[:length]
    if record.headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        record.http_headers = _parse_fields(http_header)
    _verify_digest(record, "warc-block-digest", block)
    # Revisit and truncated records don't contain the full payload that their digest describes.
    is_partial = (
        record.headers.get("warc-type") == "revisit"
        or "warc-truncated" in record.headers
    )
    _verify_digest(record, "warc-payload-digest", None if is_partial else payload)
    record.payload = payload


def _verify_digest(record: Record, name: str, content: bytes | None) -> None:
    if not (digest_field := record.headers.get(name)):
        return
    try:
        expected = parse_digest(digest_field)
    except ValueError as error:
        raise CorruptRecordError(f"{name} can't be read") from error
    if (
        content is not None
        and _hasher(digest_field.partition(":")[0], content).digest() != expected
    ):
        raise CorruptRecordError(f"{name} doesn't match")


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    lines = (
        line.partition(":")
        for line in unfolded.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


class _GzipMemberReader:
    """Streaming reader that decompresses gzip members on demand."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._fetched = 0
        self._waiting = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def open_next(self) -> bool:
        self.offset = self._fetched - len(self._waiting)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fetch()

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        parts, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            if not self._fetch():
                raise EOFError("the file ends within a member")
            parts.append(inflater.decompress(self._waiting, size))
            size -= len(parts[-1])
            self._waiting = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        return b"".join(parts)

    def skip_rest(self) -> None:
        while self.read(_READ_BYTES):
            pass

    def seek_next_header(self) -> None:
        """Seek to the next gzip header.

        Scans from the current member's start, since decompression may have overrun later members.
        """
        self._fetched, buffer = self._stream.seek(self.offset + 1), b""
        while (index := buffer.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            self._fetched += len(chunk)
        self._waiting = buffer[index:] if index >= 0 else b""

    def _fetch(self) -> bool:
        if not self._waiting:
            self._waiting = self._stream.read(_READ_BYTES)
            self._fetched += len(self._waiting)
        return bool(self._waiting)
