"""Read the text members of a zip archive in bounded memory."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice
from typing import IO

import pyarrow as pa

from starmill.kernels.files import open_file

# Exceptions that zipfile and its codecs raise for corrupt, encrypted or unsupported archives.
UNREADABLE_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MAX_BUFFERED_BLOCKS = 256
_SKIP_BYTES = 1 << 20


class StorageReadError(Exception):
    """Raised when a storage read fails. It does not imply that the archive is corrupt."""


class _RangeReader(io.RawIOBase):
    """A seekable reader that fetches only the requested byte ranges from storage."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        try:
            data = self._file.read_at(len(buffer), self._position)
        except OSError as error:
            raise StorageReadError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def open_by_ranges(path: str) -> Iterator[zipfile.ZipFile]:
    """Open the archive at ``path`` for range reads, loading only its central directory up front."""
    try:
        file = open_file(path)
    except OSError as error:
        raise StorageReadError(str(error)) from error
    with file, zipfile.ZipFile(
        io.BufferedReader(_RangeReader(file), _SKIP_BYTES)
    ) as archive:
        yield archive


def should_extract(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, names: Collection[str]
) -> bool:
    """Return whether the entry's basename is in ``names`` and no later entry has the same path."""
    return entry.filename.rpartition("/")[2] in names and entry is archive.getinfo(
        entry.filename
    )


def _error_block(error: Exception) -> dict:
    return {"error": f"{type(error).__name__}: {error}"}


def _iter_text_blocks(member: IO[bytes], block_bytes: int) -> Iterator[tuple[int, str]]:
    """Yield the first line number and text of each block of complete, LF-separated lines."""
    first_line = 1
    while data := member.read(block_bytes):
        if not data.endswith(b"\n"):
            data += member.readline()
        data = data.replace(b"\r\n", b"\n").removesuffix(b"\n")
        yield first_line, data.decode("utf-8", errors="replace")
        first_line += data.count(b"\n") + 1


def _iter_member_blocks(
    archive: zipfile.ZipFile,
    names: Collection[str],
    block_bytes: int,
    member_indices: Iterable[int] | None = None,
) -> Iterator[dict]:
    """Read members to EOF to verify their checksums, yielding text blocks for those in ``names``."""
    entries = archive.infolist()
    for entry in (
        entries if member_indices is None else (entries[i] for i in member_indices)
    ):
        with archive.open(entry) as member:
            if should_extract(archive, entry, names):
                for first_line, text in _iter_text_blocks(member, block_bytes):
                    yield {
                        "member": entry.filename,
                        "first_line": first_line,
                        "text": text,
                    }
            while member.read(_SKIP_BYTES):
                pass


def stream_archive_blocks(
    path: str,
    member_indices: Iterable[int] | None,
    names: Collection[str],
    block_bytes: int,
) -> Iterator[dict]:
    """Stream blocks from selected (or all) members, ending with an ``error`` block if unreadable."""
    try:
        with open_by_ranges(path) as archive:
            yield from _iter_member_blocks(archive, names, block_bytes, member_indices)
    except UNREADABLE_ARCHIVE_ERRORS as error:
        yield _error_block(error)


def read_verified_blocks(
    content: bytes | None, names: Collection[str], block_bytes: int
) -> Iterator[dict]:
    """Yield blocks (``member``, ``first_line``, ``text``) of the named members, or one ``error``.

    All checksums are verified before anything is yielded, so a corrupt archive never produces
    partial output. An archive is decompressed twice only if its text exceeds the buffer limit.
    """
    if content is None:
        yield {
            "error": "Hidden: rename the file or folder whose name starts with '_' or '.'"
        }
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        blocks = _iter_member_blocks(archive, names, block_bytes)
        buffered = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
        n_overflow = sum(1 for _ in blocks)
    except UNREADABLE_ARCHIVE_ERRORS as error:
        yield _error_block(error)
        return
    with archive:
        yield from (
            _iter_member_blocks(archive, names, block_bytes) if n_overflow else buffered
        )
