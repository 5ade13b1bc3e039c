"""WARC (ISO 28500) record parsing and serialization, and file I/O on storage shared by all executors."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from pyarrow import fs

RECORD_END = b"\r\n\r\n"

# Chunk size for copying content blocks. Also the maximum header size.
CHUNK_BYTES = 2**20


class MalformedArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: Mapping[str, str]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), RECORD_END, block, RECORD_END]
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record's header, skipping leading blank lines. Return None at EOF."""
    line = stream.readline(CHUNK_BYTES)
    while line.isspace():
        line = stream.readline(CHUNK_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError("A record doesn't start with its version.")
    raw = bytearray(line)
    while line.rstrip(b"\r\n"):
        raw += (line := stream.readline(CHUNK_BYTES))
        if not line or len(raw) > CHUNK_BYTES:
            raise MalformedArchiveError("A header doesn't end.")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    fields = {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise MalformedArchiveError("A record has no length.")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows `header` in chunks."""
    remaining = int(header.fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, CHUNK_BYTES))
        if not chunk:
            raise MalformedArchiveError("A record is cut short.")
        remaining -= len(chunk)
        yield chunk


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to `uri` on success, so the write is safe to retry."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
