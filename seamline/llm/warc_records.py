"""Parse and serialize WARC 1.1 records. Content blocks are read lazily."""

import io
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 3

# Gzip header with the "sl" extra field suggested by the WARC standard: the member's compressed and uncompressed sizes.
_MEMBER_HEADER = struct.Struct("<4s6xH2sHII")
_MEMBER_MARKS = (GZIP_MAGIC + b"\x08\x04", 12, b"sl", 8)

_STEP = 1 << 16
_CONTROL_ESCAPES = {code: f"%{code:02X}" for code in [*range(32), 127]}


class WarcError(ValueError):
    """Raised when a file is corrupt, truncated or not in WARC format."""


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name. Valid only until the next record is read."""

    def __init__(self, stream: BinaryIO, offset: int | None) -> None:
        self.offset, self.fills_member = offset, False
        self.headers = _parse_fields(_read_head(stream))
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise WarcError(f"a record has the Content-Length {length!r}")
        self._stream, self._unread = stream, int(length)

    def read_http_headers(self) -> str | None:
        """Read the HTTP headers, or return None if the block is not an HTTP message. Call before ``read_payload``."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None
        header_bytes = _read_head(self._stream, self._unread)
        self._unread -= len(header_bytes)
        return header_bytes.decode(errors="replace")

    def read_payload(self) -> bytes:
        """Read the rest of the content block as raw bytes."""
        payload = self._stream.read(self._unread)
        if len(payload) < self._unread:
            raise WarcError("the file ends inside a record")
        self._unread = 0
        # Drain the gzip member, because its checksum is only verified at the end.
        while self.fills_member and self._stream.read(_STEP):
            pass
        return payload

    def skip(self) -> None:
        """Skip the rest of the content block, seeking if the stream supports it."""
        if self._stream.seekable() and self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            if not (bytes_read := len(self._stream.read(min(self._unread, _STEP)))):
                raise WarcError("the file ends inside a record")
            self._unread -= bytes_read


def read_records(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records that begin in the byte range ``[start, stop)``. ``start`` must be a record boundary.

    A gzip member that declares its length is decompressed only as far as it is read. Other members must be
    fully decompressed to find their end, and their records have no ``offset``.
    """
    while start < stop:
        file.seek(start)
        header_bytes = file.read(_MEMBER_HEADER.size)
        *signature, length, _ = _MEMBER_HEADER.unpack(
            header_bytes.ljust(_MEMBER_HEADER.size)
        )
        file.seek(start)
        if tuple(signature) != _MEMBER_MARKS or length <= len(header_bytes):
            stream = (
                _open_gzip_stream(file, stop - start, _STEP)
                if header_bytes.startswith(GZIP_MAGIC)
                else file
            )
            while record := _next_record(stream, stop):
                yield record
                record.skip()
            return
        if start + length > stop:
            raise WarcError("the file ends inside a record")
        if record := _next_record(_open_gzip_stream(file, length, 1024), stop):
            record.offset, record.fills_member = start, True
            yield record
        start += length


def serialize_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, as a separate gzip member if ``compress`` is set.

    Null headers are omitted, and control characters in headers are percent-encoded.
    """
    lines = [
        f"{name}: {value}".translate(_CONTROL_ESCAPES)
        for name, value in headers
        if value is not None
    ]
    raw = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    if not compress:
        return raw
    trailer = struct.pack("<II", zlib.crc32(raw), len(raw))
    compressed = zlib.compress(raw, COMPRESSION_LEVEL, -zlib.MAX_WBITS) + trailer
    return (
        _MEMBER_HEADER.pack(
            *_MEMBER_MARKS, _MEMBER_HEADER.size + len(compressed), len(raw)
        )
        + compressed
    )


def _next_record(stream: BinaryIO, stop: int) -> Record | None:
    while (line := stream.readline(_STEP)).isspace():
        pass
    offset = stream.tell() - len(line) if stream.seekable() else None
    if not line or offset is not None and offset >= stop:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"a record begins with {line[:20]!r}")
    return Record(stream, offset)


def _read_head(stream: BinaryIO, limit: int = sys.maxsize) -> bytes:
    """Read header lines through the first blank line, or until the block ends after ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields, name = {}, ""
    for line in header_bytes.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _open_gzip_stream(file: BinaryIO, length: int, buffer_size: int) -> BinaryIO:
    return io.BufferedReader(_Inflater(file, length), buffer_size)


class _Inflater(io.RawIOBase):
    """A raw stream that decompresses the gzip members in the next ``length`` bytes of a file."""

    def __init__(self, file: BinaryIO, length: int) -> None:
        self._file = file
        self._left = length
        self._member = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if not self._pending:
                self._pending = self._file.read(min(self._left, _STEP))
                self._left -= len(self._pending)
            if not self._pending and not self._member:
                return 0
            decompressor = self._member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                content = decompressor.decompress(self._pending, len(buffer))
            except zlib.error as error:
                raise WarcError(f"a gzip member is damaged: {error}") from error
            if not content and not self._pending and not decompressor.eof:
                raise WarcError("the file ends inside a gzip member")
            self._member, self._pending = (
                (None, decompressor.unused_data)
                if decompressor.eof
                else (decompressor, decompressor.unconsumed_tail)
            )
            if content:
                buffer[: len(content)] = content
                return len(content)
