"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.kernels.files import is_reachable

logger = logging.getLogger(__name__)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` for each file Spark reads at ``path``.

    Spark skips empty files and names that start with an underscore or a dot.
    """
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def list_skipped_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the path and length of each file Spark skips, walking the folder only if any exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    remaining = (
        fs.getContentSummary(hadoop_path).getFileCount()
        - list_visible_files(spark, path).count()
    )
    stack = [(hadoop_path, False)]
    while remaining and stack:
        folder, is_parent_hidden = stack.pop()
        entries = fs.listStatusIterator(folder)
        while remaining and entries.hasNext():
            entry = entries.next()
            entry_path = entry.getPath().toString()
            length = entry.getLen()
            is_hidden = is_parent_hidden or entry_path.rpartition("/")[2].startswith(
                ("_", ".")
            )
            if entry.isDirectory():
                stack.append((entry.getPath(), is_hidden))
            elif is_hidden or not length:
                remaining -= 1
                yield entry_path, length


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Fingerprint the file names, sizes and modification times at ``path`` to detect changes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    hashes = F.xxhash64("path", "length", "modificationTime").cast("decimal(38)")
    digest = list_visible_files(spark, path).agg(F.sum(hashes)).first()[0]
    uri = fs.makeQualified(hadoop_path).toString()
    return (
        f"{uri}: {summary.getFileCount()} files, {summary.getLength()} bytes, {digest}"
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it is in remote storage."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def opens_in_python(spark: SparkSession, path: str) -> bool:
    """Return whether Python tasks can open the files at ``path`` directly for range reads."""
    return is_reachable(qualify_path(spark, path))


def change_suffixes(spark: SparkSession, path: str, old: str, new: str) -> None:
    """Replace the suffix ``old`` with ``new`` on the files Spark has just written to ``path``."""
    fs, _ = _resolve_hadoop_path(spark, path)
    for name in list_names(spark, path):
        if name.endswith(old):
            names = (name, name.removesuffix(old) + new)
            if not fs.rename(
                *(
                    _resolve_hadoop_path(spark, f"{path}/{file_name}")[1]
                    for file_name in names
                )
            ):
                raise OSError(f"could not rename {path}/{name}")


class TemporaryFolder:
    """A new folder in ``parent`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Remove the folder now."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` when the block succeeds.

    Readers never see partial output, and existing output is never overwritten. Like Spark's
    streaming checkpoints, this requires a file system with atomic rename.
    """
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    fs, staging_hadoop_path = _resolve_hadoop_path(spark, staging_path)
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield staging_path
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} has already been written")
        if not fs.rename(staging_hadoop_path, hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")
    except Exception:
        fs.delete(staging_hadoop_path, True)
        raise
    logger.info("wrote %s", path)
