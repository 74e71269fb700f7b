"""Round-trip tests for WARC reading and writing. All pages and corrupt files are synthetic."""

import gzip
import io
import zlib

import pytest
from pyspark.sql import functions as F

from starmill.llm import jobs
from starmill.llm.captures import assemble_captures, resolve_revisits
from starmill.llm.warc import read_warc, write_warc
from starmill.llm.warc_records import parse_records
from starmill.storage import folders
from tests.llm.samples import EDGE_CASE_TEXTS, prose, sha256, with_conflicting_columns
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
NESTED_WARC_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\0"
    * 3
)


def reference_inventory(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        ]
        original_id = (
            min(matching_ids, default=None) if len(payload) >= 100 else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha256(payload), *record_fields


def _record(record_type, record_id, *concurrent_ids, block=b"body"):
    links = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{links}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_job_matches_reference_on_edge_case_pages(
    spark, no_broadcasts, sample_dir, tmp_path
):
    rows = [(page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS, 5000)]
    rows += [
        (page_id, "http://[bad\r\nWARC-Type: x /é", NESTED_WARC_PAYLOAD)
        for page_id in (-1, 2**63 - 1, None)
    ]
    rows += [
        (7000 + i, "", "é" * 49 + suffix)
        for i, suffix in enumerate(["a", "a", "é", "é"])
    ]
    rows += (
        [(8000, "u", "r" * 100)] * 2
        + [(8001, "u", "r" * 100)] * 2
        + [(None, None, None)]
    )
    rows += [(9000 - i, f"http://hot.example/{i}", "hot " * 50) for i in range(300)]
    rows += map(tuple, spark.read.parquet(f"{sample_dir}/pages.parquet").collect())
    pages = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "payload", "page", "original", "seconds"
    )
    pages.repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(jobs.warc_round_trip(spark, str(tmp_path)), reference_inventory(rows))


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    html = F.expr("IF(id = 0, repeat('huge', 5000000), 'small') AS html")
    pages = spark.range(0, 2, 1, 1).select(
        "*", F.lit("https://a.example/p?q#f").alias("url"), html
    )
    pages = pages.selectExpr(
        "id AS page_id", "url", "html", "timestamp_seconds(86400) AS at"
    )
    write_warc(pages, f"{tmp_path}/out", fetched_at="at")
    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    data, members = warc_path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    assert len(members) == 6
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n" in members[0]
    assert b"WARC-Date: 1970-01-02T00:00:00Z\r\n" in members[1][:500]
    assert members[1].endswith(b"\r\n\r\n" + b"huge" * 5_000_000 + b"\r\n\r\n")


@pytest.mark.parametrize(
    "streamed", [True, False], ids=["streamed", "handed over by Spark"]
)
def test_revisits_omit_payload_and_resolve_to_original(
    spark, tmp_path, monkeypatch, streamed
):
    path = f"{tmp_path}/with blank"
    write_warc(
        create_df(
            spark,
            [(2, "b", NESTED_WARC_PAYLOAD), (1, "a", NESTED_WARC_PAYLOAD)],
            PAGES_SCHEMA,
        ),
        path,
    )
    assert folders.opens_in_python(spark, path)
    monkeypatch.setattr(folders, "opens_in_python", lambda *_: streamed)
    responses = read_warc(spark, path).filter("record_type IN ('response', 'revisit')")
    resolved_df = resolve_revisits(responses).select(
        "target_uri", "payload", "original.payload"
    )
    expected = [
        ("a", NESTED_WARC_PAYLOAD.encode(), None),
        ("b", b"", NESTED_WARC_PAYLOAD.encode()),
    ]
    assert_rows(resolved_df.toDF("uri", "own", "original"), expected)


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    plain_records = [
        _record("warcinfo", "i"),
        _record("request", "a1"),
        _record("metadata", "a3", "a2"),
    ]
    plain_records += [_record("request", "b2", "b3"), _record("request", "c2", "c1")]
    gzip_records = [
        _record("response", "a2", "a1"),
        _record("revisit", "b3"),
        b"junk\r\n",
    ]
    gzip_records += [
        _record("metadata", "b1", "b2"),
        _record("metadata", "b4", "b2", "b3"),
    ]
    gzip_records += [_record("metadata", "c3", "c1")]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records = with_conflicting_columns(
        read_warc(spark, str(tmp_path)), "record", "node", "root", "part"
    )
    actual = [
        tuple(
            " ".join(record.record_id or "error" for record in group)
            for group in row[2:]
        )
        for row in assemble_captures(records).collect()
    ]
    expected = [("<a1>", "<a2>", "<a3>", ""), ("<b2>", "<b3>", "<b1> <b4>", "")]
    expected += [("<c2>", "", "<c3>", ""), ("", "", "", "<i>"), ("", "", "", "error")]
    assert_rows(actual, expected)


def test_splits_large_capture_across_rows_without_data_loss(spark, tmp_path):
    metadata_records = [_record("metadata", f"m{i}", "a") for i in range(500)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([_record("response", "a"), *metadata_records])
    )
    rows = assemble_captures(
        read_warc(spark, str(tmp_path)), records_per_row=50
    ).collect()
    assert {row.capture_id for row in rows} == {"<a>"}
    assert max(len(row.metadata) for row in rows) < 100
    assert sum(len(row.metadata) + len(row.responses) for row in rows) == 501


VALID_RECORD = _record("resource", "a")


@pytest.mark.parametrize(
    ("data", "outcomes"),
    [
        (b"", []),
        (VALID_RECORD.replace(b"\r\n", b"\n") * 2, [True, True]),
        (VALID_RECORD + VALID_RECORD[:-6], [True, False]),
        (
            VALID_RECORD.replace(b"Length: 4", b"Length: x") + VALID_RECORD,
            [False, True],
        ),
        (
            VALID_RECORD.replace(b"Length: 4", b"Length: 1") + VALID_RECORD,
            [False, True],
        ),
        (VALID_RECORD.replace(b"Length: 4", b"Length: " + b"9" * 17), [False]),
        (gzip.compress(VALID_RECORD) + gzip.compress(VALID_RECORD)[:30], [True, False]),
    ],
    ids=[
        "empty",
        "bare line feeds",
        "cut off",
        "no length",
        "too short",
        "too long",
        "cut gzip",
    ],
)
def test_reports_corrupt_records_and_parses_valid_ones(data, outcomes):
    records = parse_records(io.BytesIO(data))
    assert [(record.get("payload"), "error" in record) for record in records] == [
        (b"body", False) if is_valid else (None, True) for is_valid in outcomes
    ]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
@pytest.mark.parametrize("n_words", [20, 8000])
@pytest.mark.parametrize(
    "damage",
    [
        lambda member, offset: member[:offset],
        lambda member, offset: member[:offset]
        + bytes([member[offset] ^ 0xFF])
        + member[offset + 1 :],
        lambda member, offset: member[:offset]
        + b"\x1f\x8b\x08junk" * 3000
        + member[offset:],
    ],
    ids=["cut off", "flipped byte", "junk put in"],
)
def test_corrupt_gzip_member_does_not_affect_other_records(level, n_words, damage):
    blocks = [prose(seed, n_words if seed == 1 else 20).encode() for seed in range(6)]
    members = [
        gzip.compress(_record("resource", "a", block=block), level) for block in blocks
    ]
    for offset in range(10, len(members[1]), 1 + n_words // 80):
        corrupted = [
            members[0],
            damage(members[1], offset),
            *members[2:4],
            members[4][:40],
            members[5],
        ]
        records = list(parse_records(io.BytesIO(b"".join(corrupted))))
        payloads = [record["payload"] for record in records if "error" not in record]
        # Corruption after a record's last byte may leave that record intact.
        assert payloads in (
            [blocks[0], *blocks[2:4], blocks[5]],
            [*blocks[:4], blocks[5]],
        )
        assert len(records) - len(payloads) >= 2
