"""Write pages as WARC (web archive) files, and read any WARC files into a DataFrame of records.

Each page produces three records: a response, plus request and metadata records that reference it in
``WARC-Concurrent-To``. Payloads are deduplicated: a shared payload is stored once, and the other
pages get a revisit record instead of a response. ``captures`` reassembles the records.
"""

from __future__ import annotations

import datetime
import io
import re
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.kernels.files import open_file
from starmill.llm.batches import python_values, use_small_batches
from starmill.llm.corpus import digest, store, text_bytes
from starmill.llm.warc_records import (
    RECORD_SCHEMA,
    compress_record,
    to_arrow_batches,
    parse_records,
)
from starmill.operators.joins import lookup
from starmill.storage import folders
from starmill.storage.scratch import release

# Below this size, a revisit record would be larger than the payload it replaces.
MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "page-id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_URL_PATTERN = re.compile(
    r"(?:[^:/?#]+://(?:[^/?#]*@)?(?P<host>[^/?#]*))?/?(?P<path>[^#]*)"
)
_RESPONSE, _REQUEST, _METADATA = range(3)
# Spark's text writer appends a separator to each row. Rows end with a short metadata record, and a
# gzip member under 16 MB ends in a zero byte, so that byte is stripped and the writer restores it.
_SEPARATOR = b"\0"


def _record_ids(page_key: bytes) -> list[str]:
    """Return a page's record ids, indexed by type: UUIDs that differ only in their last byte."""
    prefix = uuid.UUID(bytes=page_key[:16], version=4).urn[:-2]
    return [f"<{prefix}{kind:02x}>" for kind in (_RESPONSE, _REQUEST, _METADATA)]


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _DEFAULT_TARGET_URI


def _format_warc_date(seconds: int) -> str:
    return (
        f"{datetime.datetime.fromtimestamp(seconds, datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    )


def _build_page_records(
    page: dict, original: dict | None, digest: bytes, payload: bytes
) -> bytes:
    """Build a page's three records, using a revisit record if ``original`` is a different page."""
    uri = _encode_target_uri(page["url"])
    ids = _record_ids(page["key"])
    common = {"WARC-Date": _format_warc_date(page["seconds"]), "WARC-Target-URI": uri}

    def build_record(
        kind: int, warc_type: str, content_type: str, block: bytes, extra: dict
    ) -> bytes:
        id_headers = {"WARC-Type": warc_type, "WARC-Record-ID": ids[kind]}
        return compress_record(
            id_headers | common | extra | {"Content-Type": content_type}, block
        )

    warc_type, fields = "response", {"WARC-Payload-Digest": f"sha256:{digest.hex()}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    head += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original and original["key"] != page["key"]:
        warc_type, payload = "revisit", b""
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_ids(original["key"])[_RESPONSE],
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        }
    request = _URL_PATTERN.match(uri).expand(
        "GET /\\g<path> HTTP/1.1\r\nHost: \\g<host>\r\n\r\n"
    )
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    link = {"WARC-Concurrent-To": ids[_RESPONSE]}
    return (
        build_record(
            _REQUEST,
            "request",
            "application/http;msgtype=request",
            request.encode(),
            link,
        )
        + build_record(
            _RESPONSE,
            warc_type,
            "application/http;msgtype=response",
            head + payload,
            fields,
        )
        + build_record(
            _METADATA, "metadata", "application/warc-fields", metadata.encode(), link
        )
    )


def _structs_to_dicts(structs: pa.StructArray) -> Iterator[dict | None]:
    """Convert page structs to dictionaries column by column, which is much faster than by row."""
    names = [field.name for field in structs.type]
    rows = zip(*(field.to_pylist() for field in structs.drop_null().flatten()))
    for is_valid in python_values(structs.is_valid()):
        yield dict(zip(names, next(rows))) if is_valid else None


def _serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (_structs_to_dicts(batch[name]) for name in ("page", "original"))
        contents = (python_values(batch[name]) for name in ("digest", "payload"))
        rows = [
            row.removesuffix(_SEPARATOR)
            for row in map(_build_page_records, *pages, *contents)
        ]
        yield pa.record_batch([pa.array(rows, pa.binary())], ["members"])


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: Column | str | None = None,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new folder ``path``, one file per task.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest id
    gets the response record and the others get revisit records. Null ids sort last, and ties are
    broken by URL. Duplicate rows produce duplicate records. A null ``html`` is written as empty,
    and payloads are never truncated. URLs are percent-encoded, and a null URL becomes
    ``about:blank``. Record dates come from the ``fetched_at`` timestamp, defaulting to the current
    time where it is missing. Other columns are ignored.

    Files are written through Spark's commit protocol and the folder is published atomically, so a
    lost executor leaves no partial or duplicate files. Empty input gives a folder with no records.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    now = F.lit(int(datetime.datetime.now(datetime.UTC).timestamp())).cast("long")
    seconds = now if fetched_at is None else F.coalesce(F.unix_seconds(fetched_at), now)
    normalized = pages.select(
        F.isnull("page_id").alias("nameless"),
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        seconds.alias("seconds"),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", digest("payload"))
    key = digest(F.to_json(F.struct("page_id", "url", "seconds", "digest"))).alias(
        "key"
    )
    page = F.struct("nameless", "page_id", "url", "seconds", key).alias("page")
    rows = normalized.select(page, "digest", "payload")

    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    duplicates = store(digest_counts.where(F.col("n") > 1), "shared-payloads")
    with_originals = lookup(
        rows, {"digest": duplicates.drop("n")}, {"digest": duplicates}
    )
    gzip_members = with_originals.mapInArrow(_serialise, "members binary")
    with folders.publishing(spark, path) as staging_path:
        raw = gzip_members.select(F.col("members").cast("string"))
        raw.write.text(staging_path, compression="none", lineSep=_SEPARATOR.decode())
        folders.change_suffixes(spark, staging_path, ".txt", ".warc.gz")
    release(duplicates)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            path = file["path"]
            with (
                io.BytesIO(file["content"]) if "content" in file else open_file(path)
            ) as stream:
                for position, record in enumerate(parse_records(stream)):
                    yield record | {"file": path, "position": position}

    return to_arrow_batches(iter_records(), RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per record.

    Each row has the record's ``file`` and ``position``, the fields that link records, the remaining
    ``headers`` keyed by lowercase name, and the ``payload``. For HTTP messages, the start line and
    headers are in ``http_head`` and the body is not decoded. Corrupt input produces a row with only
    an ``error`` instead of failing the job.

    Files are streamed, so a task holds one record at a time. Spark loads whole files only on file
    systems that Python cannot open. Use ``warc_ranges`` to split a very large file across tasks.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    columns = ["path"] if folders.opens_in_python(spark, path) else ["path", "content"]
    return files.select(columns).mapInArrow(
        _parse_files, from_arrow_schema(RECORD_SCHEMA)
    )


def metadata_field(payload: Column, name: str) -> Column:
    """Return the value of field ``name`` in a metadata record's payload, or null if missing."""
    value = F.regexp_extract(
        payload.cast("string"), rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1
    )
    return F.nullif(value, F.lit(""))
