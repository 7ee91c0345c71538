"""Serialization and parsing of WARC records, either uncompressed or with one gzip member per record.

A record consists of a version line, named fields, an empty line, a block of ``Content-Length`` bytes and two CRLFs.
The block of an HTTP record is the HTTP header followed by the payload.
"""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
HTTP_CONTENT_TYPE = "application/http"
MAX_LINE_BYTES = 1 << 24

# A gzip header with the "sl" extra field, where crawlers store the member's compressed and uncompressed lengths.
GZIP_MAGIC = b"\x1f\x8b"
GZIP_START = GZIP_MAGIC + b"\x08\x04" + bytes(5) + b"\xff"
SKIP_FIELD = struct.pack("<H2sH", 12, b"sl", 8)
SKIP_LENGTHS_STRUCT = struct.Struct("<II")
MEMBER_HEADER_BYTES = len(GZIP_START) + len(SKIP_FIELD) + SKIP_LENGTHS_STRUCT.size

COMPRESSION_LEVEL = 4

# Reading a header decompresses at most this many bytes past its end.
HEADER_BUFFER_BYTES = 1024
DISCARD_BYTES = 1 << 16

CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
EMPTY_LINE = re.compile(rb"\r?\n\r?\n")


@dataclass(frozen=True)
class Record:
    """A WARC record and its byte ``offset`` in the file. The keys of ``fields`` are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes | None

    def split_block(self) -> tuple[str | None, bytes | None]:
        """Return the HTTP header, if the record has one, and the payload."""
        if self.block is None or not self.fields.get(
            "content-type", ""
        ).lower().startswith(HTTP_CONTENT_TYPE):
            return None, self.block
        header, *payload = EMPTY_LINE.split(self.block, maxsplit=1)
        return header.decode(errors="replace"), b"".join(payload)


def encode_record(
    fields: Mapping[str, str], http_header: str | None, payload: bytes
) -> bytes:
    """Serialize a record. Control characters in field values are percent-encoded to prevent header injection."""
    if invalid_names := [name for name in fields if not FIELD_NAME.fullmatch(name)]:
        raise ValueError(f"not the name of a WARC field: {invalid_names[0]!r}")
    block = (
        payload
        if http_header is None
        else http_header.encode() + 2 * LINE_END + payload
    )
    lines = [
        f"{name}: {CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), value)}"
        for name, value in fields.items()
    ]
    return LINE_END.join(
        [
            VERSION,
            *map(str.encode, lines),
            b"Content-Length: %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member that readers can skip without decompressing."""
    compressed = zlib.compress(record, COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    lengths = SKIP_LENGTHS_STRUCT.pack(
        MEMBER_HEADER_BYTES + len(compressed) + SKIP_LENGTHS_STRUCT.size, len(record)
    )
    return b"".join(
        [
            GZIP_START,
            SKIP_FIELD,
            lengths,
            compressed,
            SKIP_LENGTHS_STRUCT.pack(zlib.crc32(record), len(record)),
        ]
    )


def scan_records(
    file: io.BufferedReader,
    start: int,
    end: int,
    should_read_block: Callable[[dict], bool],
) -> Iterator[Record]:
    """Yield the records between two record boundaries, reading a block only if ``should_read_block(fields)`` is true.

    Raises ``ValueError`` on a malformed or truncated record.
    """
    offset = file.seek(start)
    while offset < end:
        prefix = file.read(MEMBER_HEADER_BYTES)
        file.seek(offset)
        if prefix.startswith(GZIP_MAGIC):
            yield _read_member(file, offset, _member_length(prefix), should_read_block)
        elif prefix.startswith((b"\r", b"\n")):
            file.seek(offset + len(prefix) - len(prefix.lstrip(LINE_END)))
        else:
            yield _read_plain(file, offset, should_read_block)
        offset = file.tell()
    if offset > end:
        raise ValueError("the last record is cut off")


def _member_length(header: bytes) -> int | None:
    has_skip_field = (
        len(header) == MEMBER_HEADER_BYTES
        and header[:4] == GZIP_START[:4]
        and header[10:16] == SKIP_FIELD
    )
    return (
        SKIP_LENGTHS_STRUCT.unpack(header[-SKIP_LENGTHS_STRUCT.size :])[0]
        if has_skip_field
        else None
    )


def _read_plain(
    file: BinaryIO, offset: int, should_read_block: Callable[[dict], bool]
) -> Record:
    record = _read_record(file, offset, should_read_block)
    if record.block is None:
        file.seek(int(record.fields["content-length"]), io.SEEK_CUR)
    return record


def _read_member(
    file: io.BufferedReader,
    offset: int,
    length: int | None,
    should_read_block: Callable[[dict], bool],
) -> Record:
    """Read the record in a gzip member.

    A member of unknown length must be decompressed to find its end, but a skipped block is discarded chunk by chunk.
    """
    member = io.BufferedReader(_GzipMemberReader(file), HEADER_BUFFER_BYTES)
    record = _read_record(member, offset, should_read_block)
    if record.block is None and length:
        file.seek(offset + length)
        return record
    unread_bytes = int(record.fields["content-length"]) if record.block is None else 0
    if sum(
        map(len, iter(partial(member.read, DISCARD_BYTES), b""))
    ) > unread_bytes + len(VERSION):
        raise ValueError(
            f"the gzip member at offset {offset} holds more than one record"
        )
    return record


def _read_record(
    stream: BinaryIO, offset: int, should_read_block: Callable[[dict], bool]
) -> Record:
    if not stream.readline(MAX_LINE_BYTES).startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts at offset {offset}")
    fields, name = {}, None
    while (
        line := stream.readline(MAX_LINE_BYTES)
        .rstrip(LINE_END)
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(f"the record at offset {offset} has no valid Content-Length")
    block = (
        stream.read(int(fields["content-length"]))
        if should_read_block(fields)
        else None
    )
    if block is not None and len(block) < int(fields["content-length"]):
        raise ValueError(f"the record at offset {offset} is cut off")
    return Record(offset, fields, block)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is exhausted, the file is positioned at the start of the next."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise ValueError("the last record is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
