"""Test helpers for building small tables, comparing results and inspecting Spark execution."""

import datetime
import io
import json
import math
import zipfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmill.sources.tables import SCHEMAS
from starmill.storage import folders

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows, schema):
    """Build an Arrow table from tuples. ``schema`` is a DDL string or a table name."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Write each table's rows to ``<folder>/<name>.parquet`` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a zip archive from a path-to-content mapping and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def seconds(iso_time):
    """Convert an ISO 8601 timestamp in UTC to Unix epoch seconds."""
    return int(
        datetime.datetime.fromisoformat(iso_time)
        .replace(tzinfo=datetime.UTC)
        .timestamp()
    )


def run_sql(data_dir, query, **extra_views):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        for name, table in extra_views.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def _sort_key(row):
    def value_key(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, round(value, 6) if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def to_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def _is_close(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return (a != a and b != b) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that two tables have the same rows, in any order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(actual, expected)


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, path_part):
    """Simulate a crash between writing and publishing a table whose path contains ``path_part``."""
    original_publishing = folders.publishing

    @contextmanager
    def crash_before_publish(spark, path):
        with original_publishing(spark, path) as staging_path:
            yield staging_path
            if path_part in path:
                raise SimulatedCrash(path)

    with monkeypatch.context() as patch:
        patch.setattr(folders, "publishing", crash_before_publish)
        yield


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id()", "*").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def measuring(spark, folder):
    """Yield a Counter that is populated with the block's Spark metrics on exit.

    The keys are ``jobs``, ``read`` (rows), ``shuffled`` (rows), ``shuffled_bytes`` and
    ``written_bytes``. The metrics come from an event log covering only the block. It is written to
    ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    totals = Counter()
    uncompressed_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf = uncompressed_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        totals["jobs"] += event["Event"] == "SparkListenerJobStart"
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals["written_bytes"] += metrics["Output Metrics"]["Bytes Written"]


def final_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    # Skip the indented initial plans that AQE also prints for the query and each subquery.
    lines, skip_indent = [], math.inf
    for line in explain_output.getvalue().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < skip_indent:
            skip_indent = indent if "== Initial Plan ==" in line else math.inf
            lines.append(line)
    return "\n".join(lines)
