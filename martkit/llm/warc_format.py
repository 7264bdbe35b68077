"""Encode and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_CHUNK_BYTES = 8192
_ESCAPES = {code: f"%{code:02X}" for code in range(ord(" ") + 1)}

Record = tuple[dict[str, str], bytes]


@dataclass(frozen=True)
class Segment:
    """A byte range of a file and its SHA-256. It is a valid record if ``headers`` is set."""

    offset: int
    length: int
    sha256: bytes
    headers: dict[str, str] | None
    block: bytes | None


def encode_resource(
    page_id: str, url: str | None, html: str | None, captured: datetime
) -> bytes:
    """Encode a page as a gzipped record with an id derived from ``page_id``, URL and content."""
    block = (html or "").encode()
    digest = hashlib.sha256(block).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}").urn
    header_lines = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {captured:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {(url or record_id).translate(_ESCAPES)}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    record = (
        "\r\n".join(header_lines).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def scan(stream: BinaryIO, compressed: bool) -> Iterator[Segment]:
    """Split an entire file into records and corrupt segments, streaming one record at a time.

    After corruption, the scan resynchronizes at the next magic bytes, so later records are still
    read. If a gzip member contains several records, the last is assigned the member's byte range
    and the others have length 0.
    """
    read_records, magic = (
        (_read_gzip_member, _GZIP_MAGIC) if compressed else (_read_plain, _PLAIN_MAGIC)
    )
    offset, file_size = 0, stream.seek(0, io.SEEK_END)
    while offset < file_size:
        stream.seek(offset)
        try:
            records = read_records(stream)
            record = next(records)
            for next_record in records:
                yield Segment(offset, 0, hashlib.sha256().digest(), *record)
                record = next_record
            stop = stream.tell()
        except (ValueError, zlib.error):
            record, stop = (None, None), _find_magic(
                stream, magic, offset + 1, file_size
            )
        yield Segment(offset, stop - offset, _hash_range(stream, offset, stop), *record)
        offset = stop


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the current position, leaving the stream at the member's end."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not (decompressed or inflater.eof):
            chunk = inflater.unconsumed_tail or self._stream.read(_CHUNK_BYTES)
            decompressed = inflater.decompress(chunk, len(buffer))
            if inflater.eof:
                self._stream.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not (chunk or decompressed):
                raise ValueError("the gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_gzip_member(stream: BinaryIO) -> Iterator[Record]:
    reader = io.BufferedReader(_GzipMemberReader(stream))
    yield _read_record(reader)
    while reader.peek(1):
        yield _read_record(reader)


def _read_plain(stream: BinaryIO) -> Iterator[Record]:
    yield _read_record(stream)


def _read_line(stream: BinaryIO) -> str:
    """Read a header line of any length, failing fast on zero-filled regions of a corrupt file."""
    chunks = [stream.readline(_CHUNK_BYTES)]
    while not chunks[-1].endswith(b"\n"):
        if not chunks[-1] or b"\0" in chunks[-1]:
            raise ValueError("the header is cut off")
        chunks.append(stream.readline(_CHUNK_BYTES))
    return b"".join(chunks).decode(errors="replace")


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so a corrupt length cannot trigger a large up-front allocation."""
    block = io.BytesIO()
    while block.tell() != length:
        if length < 0 or not block.write(
            stream.read(min(length - block.tell(), _CHUNK_BYTES))
        ):
            raise ValueError("the block is cut off")
    return block.getvalue()


def _read_record(stream: BinaryIO) -> Record:
    if stream.read(len(_PLAIN_MAGIC)) != _PLAIN_MAGIC:
        raise ValueError("no version line")
    _read_line(stream)
    headers, name = {}, None
    while (line := _read_line(stream)) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
        else:
            raise ValueError("the header is cut off")
    block = _read_block(stream, int(headers.get("content-length", "")))
    if stream.read(
        len(_RECORD_TERMINATOR)
    ) != _RECORD_TERMINATOR or not _is_digest_valid(headers, block):
        raise ValueError("the block is not the one that the header describes")
    return headers, block


def _is_digest_valid(headers: dict[str, str], block: bytes) -> bool:
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    if expected_digest == digest.hex():
        return True
    return expected_digest.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_magic(stream: BinaryIO, magic: bytes, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _CHUNK_BYTES):
        stream.seek(offset)
        if (index := stream.read(_CHUNK_BYTES + len(magic) - 1).find(magic)) >= 0:
            return offset + index
    return file_size


def _hash_range(stream: BinaryIO, start: int, stop: int) -> bytes:
    stream.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, stop, _CHUNK_BYTES):
        digest.update(stream.read(min(_CHUNK_BYTES, stop - offset)))
    return digest.digest()
