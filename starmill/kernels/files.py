"""Random-access file reads inside Spark tasks, without loading whole files into memory."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def is_reachable(path: str) -> bool:
    """Check whether Arrow can find ``path``. Some storage backends are supported only by Spark."""
    try:
        filesystem, fs_path = _resolve_filesystem(path)
        return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)
