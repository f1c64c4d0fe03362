"""Serialize WARC 1.1 records, verify their digests and parse them from a gzip stream."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from tallyworks.errors import CheckFailed

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_INFLATE_BYTES = 1024 * 1024
_MAX_HEADER_BYTES = 64 * 1024 * 1024
# Archives store responses verbatim, and some servers end lines with LF instead of CRLF.
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_FOLD_PATTERN = re.compile(rb"\r?\n[ \t]")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")


class WarcRecord(NamedTuple):
    """A WARC record and the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers (empty for a non-HTTP block) and the raw body."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        separator = _HTTP_HEADER_END_PATTERN.search(self.block)
        return (
            _parse_headers(self.block[: separator.start()]),
            self.block[separator.end() :],
        )


def decode_chunked_body(http_headers: Mapping[str, str], body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding.

    A body that isn't a complete chunk sequence is returned unchanged: it was either truncated or
    already decoded by a crawler that kept the header.
    """
    if not http_headers.get("transfer-encoding", "").lower().endswith("chunked"):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = min(size_line.end() + size, len(body))
        if not (line_end := _LINE_END_PATTERN.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        position = line_end.end()
    return body


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected_digest: str, content: bytes) -> bool:
    """Return whether ``content`` matches a Base32 or hex digest such as ``sha1:VALUE``."""
    algorithm, _, value = expected_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member with its length and block digest. Omit null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, level, _GZIP_WBITS
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        _HEADER_FOLD_PATTERN.sub(b" ", raw_headers).decode(errors="replace").split("\n")
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}


class _GzipMemberReader:
    """Buffered reader that decompresses concatenated gzip members on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._member = zlib.decompressobj(_GZIP_WBITS)
        self._compressed = b""
        self._content = bytearray()
        self._bytes_read = 0
        self.member_offset = 0

    def _inflate_more(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(_READ_BYTES)
            self._bytes_read += len(self._compressed)
            if not self._compressed:
                if self._bytes_read and not self._member.eof:
                    raise ValueError("the file ends inside a gzip member")
                return False
        if self._member.eof:
            self._member = zlib.decompressobj(_GZIP_WBITS)
            self.member_offset = self._bytes_read - len(self._compressed)
        member = self._member
        self._content += member.decompress(self._compressed, _INFLATE_BYTES)
        self._compressed = member.unused_data if member.eof else member.unconsumed_tail
        return True

    def has_more(self) -> bool:
        while not self._content:
            if not self._inflate_more():
                return False
        return True

    def take(self, size: int) -> bytes:
        while len(self._content) < size:
            if not self._inflate_more():
                raise ValueError("the file ends inside a record")
        data = bytes(self._content[:size])
        del self._content[:size]
        return data

    def take_head(self) -> bytes:
        while (end := self._content.find(BLANK_LINE)) < 0:
            if len(self._content) > _MAX_HEADER_BYTES or not self._inflate_more():
                raise ValueError("the headers of a record don't end")
        return self.take(end + len(BLANK_LINE))[:end]


def read_records(stream: BinaryIO, file_name: str) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time.

    Blocks are framed by ``Content-Length`` alone, so a payload may contain anything, even other
    records. Invalid compression or framing raises ``CheckFailed``.
    """
    reader = _GzipMemberReader(stream)
    try:
        while reader.has_more():
            offset, raw_headers = reader.member_offset, reader.take_head()
            headers = _parse_headers(raw_headers)
            if (
                not raw_headers.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ValueError("a record lacks its version or its Content-Length")
            block = reader.take(int(headers["content-length"]))
            if reader.take(len(BLANK_LINE)) != BLANK_LINE:
                raise ValueError("a record doesn't end where its Content-Length says")
            yield WarcRecord(offset, headers, block)
    except (ValueError, zlib.error) as error:
        raise CheckFailed(
            f"{file_name}, at byte {reader.member_offset}: {error}"
        ) from error
