"""Locate the members of a ZIP file with a few range reads, following the public ZIP specification (APPNOTE)."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError("damaged ZIP directory")
        return struct.unpack_from(self.layout, data, offset)


# ZIP record layouts. Fields that the reader does not need are skipped.
_EOCD = _ZipStruct(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipStruct(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_DIRECTORY_HEADER = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_UTF8_FLAG = 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**16


class ZipMember(NamedTuple):
    """A ZIP entry with its compression ``method``, data offset (``start``) and compressed ``size`` in bytes."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory. Raise ``ValueError`` if it is missing or corrupt."""
    n_entries, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_entries):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.parse(directory, pos)
        pos += _CENTRAL_DIRECTORY_HEADER.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        _, compressed_size, header_offset = _resolve_zip64_fields(
            (uncompressed_size, compressed_size, header_offset),
            directory[pos + name_len : pos + name_len + extra_len],
        )
        pos += name_len + extra_len + comment_len
        local_fields_len = sum(
            _LOCAL_HEADER.parse(file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + local_fields_len,
            compressed_size,
        )


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be in gzip format."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    stream = file.get_stream(member.start, member.size)
    chunks = iter(lambda: stream.read(_CHUNK_BYTES), b"")
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset.

    An end of central directory (EOCD) record is accepted only if its comment ends exactly at EOF.
    """
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(0, len(tail) - _EOCD.size + 1)
    while (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0:
        *location, comment_len = _EOCD.parse(tail, pos)
        if pos + _EOCD.size + comment_len == len(tail):
            locator = tail[max(0, pos - _ZIP64_LOCATOR.size) : pos]
            if locator.startswith(_ZIP64_LOCATOR.signature):
                location = _ZIP64_EOCD.parse(
                    file.read_at(_ZIP64_EOCD.size, *_ZIP64_LOCATOR.parse(locator))
                )
            if sum(location[1:]) <= file.size():
                return tuple(location)
    raise ValueError("no ZIP directory")


def _resolve_zip64_fields(fields: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace any ``fields`` that overflowed 32 bits with their values from the ZIP64 block in ``extra``."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = (
                int.from_bytes(extra[pos : pos + 8], "little")
                for pos in range(4, 4 + size, 8)
            )
            return [
                next(zip64_values, field) if field == _ZIP64_SENTINEL else field
                for field in fields
            ]
        extra = extra[4 + size :]
    return list(fields)


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
