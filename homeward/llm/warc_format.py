"""Serialize and parse WARC 1.1 (ISO 28500) records. Reads are streamed, so records need not fit in memory."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from homeward.errors import InputError

BLANK_LINE = b"\r\n\r\n"

_MAX_HEADER_BYTES = 2**24
_BLOCK_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw header, its fields keyed by lowercase name, and an iterator of content block chunks."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Each block must be consumed before advancing to the next record."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise InputError(f"expected a record, found {line[:40]!r}")
        header = bytearray(line)
        while line.strip(b"\r\n"):
            line = stream.readline(_MAX_HEADER_BYTES - len(header))
            if not line.endswith(b"\n"):
                raise InputError("a record header does not end")
            header += line
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise InputError("a record has no valid Content-Length")
        yield Record(
            bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))
        )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the start line and unfolding indented continuation lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            raw_name, value = line.split(":", 1)
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _BLOCK_CHUNK_BYTES))
        if not chunk:
            raise InputError("a record is cut off")
        length -= len(chunk)
        yield chunk
