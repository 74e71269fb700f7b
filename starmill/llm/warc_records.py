"""Serialize and parse individual WARC records (ISO 28500) on executors."""

from __future__ import annotations

import io
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import IO

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Header fields that are extracted into dedicated columns.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
_GZIP_MAGIC = b"\x1f\x8b"
# Adding this to zlib's ``wbits`` selects the gzip format.
_GZIP_WBITS_OFFSET = 16
_CHUNK_BYTES = 1 << 20
# Input left over after a gzip member is copied again, so read compressed data in small chunks.
_PIECE_BYTES = 1 << 13
# Decompressing a corrupt member may consume later members before failing; rescan this many chunks.
_MAX_BUFFERED_PIECES = 128
_BATCH_BYTES = 2 << 20
_BYTES_PER_HEADER = 500
# Start patterns for a deflate gzip member and for an uncompressed record that follows another.
_MEMBER_START = re.compile(_GZIP_MAGIC + b"\x08")
_RECORD_START = re.compile(rb"WARC/1\.(?<=\r\n\r\nWARC/1\.)")
# Extra bytes scanned on each side of a chunk, more than enough for either pattern.
_OVERLAP_BYTES = 16
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    record = b"".join((header, block, b"\r\n\r\n"))
    # Initializing full-size zlib tables would take longer than compressing a short record.
    window_bits = min((len(record) + 512).bit_length(), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        wbits=_GZIP_WBITS_OFFSET + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


class _GzipMemberReader(io.RawIOBase):
    """Reader for multi-member gzip files. The ``gzip`` module is slow on many small members."""

    def __init__(self, file: IO[bytes]) -> None:
        self._file = file
        self._unread = b""
        self._member = None
        # The most recent compressed chunks of the current member, excluding its first byte.
        self._taken = deque(maxlen=_MAX_BUFFERED_PIECES)

    def readable(self) -> bool:
        return True

    def _take(self) -> bytes:
        self._taken.append(self._file.read(_PIECE_BYTES))
        return self._taken[-1]

    def skip_broken_member(self) -> None:
        """Skip to the next member that starts with a WARC record, or to EOF if there is none."""
        data = b"".join(self._taken) if self._member else b""
        self._unread, self._member = b"", None
        while (lookahead := self._file.read(_PIECE_BYTES)) or data:
            window = data + lookahead
            for match in _MEMBER_START.finditer(window):
                if _is_gzipped_record(
                    window[match.start() : match.start() + _PIECE_BYTES]
                ):
                    self._unread = window[match.start() :]
                    return
            data = lookahead

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            chunk, self._unread = self._unread or self._take(), b""
            if self._member is None:
                if not chunk:
                    break
                if not (chunk := chunk.lstrip(b"\0")):
                    continue
                self._member = zlib.decompressobj(_GZIP_WBITS_OFFSET + zlib.MAX_WBITS)
                self._taken.clear()
                self._taken.append(chunk[1:])
            data = self._member.decompress(chunk, len(buffer))
            if self._member.eof:
                self._unread, self._member = self._member.unused_data, None
            elif data or chunk:
                self._unread = self._member.unconsumed_tail
            else:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _read_fields(stream: IO[bytes]) -> dict[str, str]:
    """Read header fields, keyed by lowercase name. Values of repeated fields are space-joined."""
    lines = []
    while (line := stream.readline(_CHUNK_BYTES)).rstrip(b"\r\n"):
        lines.append(line)
    fields = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", b"".join(lines).decode(errors="replace")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]} {value}" if name in fields else value
    return fields


def _read_block(stream: IO[bytes], length: int) -> bytes:
    """Read a block in chunks, so that a corrupt length cannot allocate more than the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the file ends inside a record")
    return b"".join(chunks)


def _read_record(stream: IO[bytes]) -> dict:
    fields = _read_fields(stream)
    length = fields.pop("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return {"error": "a record has no valid Content-Length"}
    block = _read_block(stream, int(length))
    if stream.readline(2) not in (b"\r\n", b"\n", b""):
        return {"error": "a record does not end where its Content-Length says"}
    record = {
        column: fields.pop(name, None) for column, name in _COLUMN_TO_HEADER.items()
    }
    record["concurrent_to"] = fields.pop("warc-concurrent-to", "").split()
    if fields.get("content-type", "").lower().startswith("application/http"):
        separator = _BLANK_LINE.search(block)
        record["http_head"], block = (
            block[: separator.start()].decode("latin-1"),
            block[separator.end() :],
        )
    return record | {"headers": fields, "payload": block}


def _read_records(stream: IO[bytes]) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline(_CHUNK_BYTES):
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            is_resyncing = "error" in record
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"error": "there are bytes outside any record"}


def parse_records(file: IO[bytes]) -> Iterator[dict]:
    """Yield records from a plain or gzipped archive, with an ``error`` record for corrupt data.

    After a malformed record, parsing resumes at the next record. After a decompression error, it
    resumes at the next gzip member that starts with a record.
    """
    stream = io.BufferedReader(file, _CHUNK_BYTES)
    is_gzip = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
    stream = io.BufferedReader(_GzipMemberReader(stream)) if is_gzip else stream
    while True:
        try:
            yield from _read_records(stream)
            return
        except (EOFError, zlib.error) as error:
            yield {"error": str(error)}
            if is_gzip:
                stream.raw.skip_broken_member()


def _is_gzipped_record(data: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS_OFFSET + zlib.MAX_WBITS).decompress(data, 5)
            == b"WARC/"
        )
    except zlib.error:
        return False


def _find_candidate_start(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the first candidate record offset in ``[start, end)``, or ``end`` if there is none."""
    is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    for chunk_start in range(start, end, _CHUNK_BYTES):
        chunk = range(chunk_start, min(chunk_start + _CHUNK_BYTES, end))
        read_start = max(chunk_start - _OVERLAP_BYTES, 0)
        data = file.read_at(chunk.stop + _OVERLAP_BYTES - read_start, read_start)
        for match in (_MEMBER_START if is_gzip else _RECORD_START).finditer(data):
            offset = read_start + match.start()
            if offset not in chunk:
                continue
            if not is_gzip or _is_gzipped_record(file.read_at(_PIECE_BYTES, offset)):
                return offset
    return end


def parse_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Yield records from the first candidate boundary in a byte range to the first one past it.

    Ranges that partition a file parse each byte exactly once. If the closing boundary is a false
    positive, the output ends with an ``error`` record.
    """
    start_offset = _find_candidate_start(file, start, end) if start else 0
    if start_offset < end:
        end_offset = _find_candidate_start(file, end, file.size())
        yield from parse_records(
            file.get_stream(start_offset, end_offset - start_offset)
        )


def to_arrow_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group parsed records into Arrow batches of a few megabytes, or more for a large record."""
    rows, n_bytes = [], 0
    for record in records:
        rows.append(record)
        n_bytes += _BYTES_PER_HEADER + len(record.get("payload", b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
