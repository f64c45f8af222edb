"""Serialise and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * _CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and payload (the content block without HTTP headers)."""
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("no WARC record starts here")
        headers, name = {}, None
        while line := stream.readline().rstrip(_CRLF).decode(errors="replace"):
            if name and line[0] in " \t":
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a WARC record is cut off or states no length")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(2 * _CRLF)[2] if is_http else block
