"""Tests for zipped releases, from archive ingestion through to the RMSE ledger."""

import zipfile
from collections import Counter

import pytest

from starmill.kernels import unzip
from starmill.plans import evaluation, evaluation_sql, ingest
from starmill.sources.archives import parse_releases, read_archives, unpack
from starmill.sources.zip_members import read_zip_members
from tests import odd_data, plain_parsing
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_rows,
    get_file_mtimes,
    create_df,
    run_sql,
    stopping_at,
    build_zip,
)


def _expected_member_lines(names=("ratings.dat", "movies.dat")):
    return [
        (archive_id, path, line_no, line)
        for archive_id, members in odd_data.release_members().items()
        for path, content in members.items()
        if path.split("/")[-1] in names
        for line_no, line in enumerate(
            plain_parsing.decode_lines(
                content if isinstance(content, bytes) else content.encode()
            ),
            1,
        )
    ]


def _expected_enriched_rows():
    def get_lines(archive_id, name):
        return [
            row[3] for row in _expected_member_lines([name]) if row[0] == archive_id
        ]

    return [
        (key, *row)
        for key in odd_data.release_members()
        for row in plain_parsing.enriched(
            get_lines(key, "ratings.dat"), get_lines(key, "movies.dat")
        )
    ]


def test_reads_valid_archives_and_reports_corrupt_ones(spark, odd_dir, tmp_path):
    assert_rows(
        ingest.archive_member_lines(spark, odd_dir, str(tmp_path)),
        _expected_member_lines(),
    )
    broken_df = spark.read.parquet(str(tmp_path / "broken_archives"))
    assert_rows(broken_df.select("archive_id"), [(6,), (7,), (8,)])


@pytest.mark.parametrize("block_bytes", [1, 37])
def test_lines_do_not_depend_on_block_size(spark, block_bytes):
    archives = create_df(spark, odd_data.release_archives(), "release_archives")
    assert_rows(
        unpack(archives, block_bytes=block_bytes).lines(), _expected_member_lines()
    )


def test_corrupt_archive_never_fails_job_or_yields_partial_output(spark):
    # Corrupt each byte of a small synthetic archive in turn.
    valid_zip = build_zip({"ratings.dat": "1::2::3::4\n" * 5})
    corrupt_zips = [
        valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    ]
    rows = [(i, "a.zip", content) for i, content in enumerate(corrupt_zips)]
    releases = unpack(create_df(spark, rows, "release_archives"))
    counts = releases.lines().groupBy("archive_id", "line").count()
    assert_rows(counts.select("line", "count").distinct(), [("1::2::3::4", 5)])
    assert releases.broken().count() > 20


def test_large_archive_is_parsed_by_multiple_tasks(spark):
    content = build_zip(
        {"ratings.dat": "".join(f"{k}::1::3::4\n" for k in range(20_000))}
    )
    archives = create_df(spark, [(1, "a.zip", content)], "release_archives")
    releases = parse_releases(archives, block_bytes=2000)
    rows_per_file = (
        releases.ratings()
        .selectExpr("input_file_name() AS part")
        .groupBy("part")
        .count()
    )
    assert max(n_rows for _, n_rows in rows_per_file.collect()) < 10_000


def test_ratings_join_to_movies_from_same_archive(
    spark, odd_dir, tmp_path, no_broadcasts
):
    assert_rows(
        ingest.ingest_archives(spark, odd_dir, str(tmp_path)), _expected_enriched_rows()
    )
    lines = _expected_member_lines(["ratings.dat"])
    parsed = [(*row, plain_parsing.rating_or_reason(row[3])) for row in lines]
    rejected = [row for row in parsed if isinstance(row[4], str)] + [
        (*row, "item_id")
        for row in _expected_member_lines(["movies.dat"])
        if plain_parsing.film(row[3])[0] is None
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "rejected_lines")), rejected)


def test_archives_to_top_titles_ranks_by_rating_count(spark, odd_dir):
    counts = Counter(row[5] for row in _expected_enriched_rows())
    ranked = [
        (title, n, 1 + sum(m > n for m in counts.values()))
        for title, n in counts.items()
    ]
    expected = [row for row in ranked if row[2] <= 20]
    assert_rows(ingest.archives_to_top_titles(spark, odd_dir), expected)


def test_release_folder_to_ledger_resumes_after_crash(spark, tmp_path, monkeypatch):
    releases_dir = tmp_path / "new releases 100%"
    output_dir = tmp_path / "out"
    releases_dir.mkdir()
    for _, name, content in odd_data.release_archives():
        (releases_dir / name).write_bytes(content)
    (releases_dir / "readme.txt").write_text("not an archive")

    with stopping_at(monkeypatch, "out/validation"), pytest.raises(SimulatedCrash):
        evaluation.release_folder_to_ledger(spark, str(releases_dir), str(output_dir))
    mtimes_after_crash = get_file_mtimes(output_dir)
    ledger = evaluation.release_folder_to_ledger(
        spark, str(releases_dir), str(output_dir)
    )

    valid_rows = [
        (*row[1:5], row[6]) for row in _expected_enriched_rows() if None not in row[1:5]
    ]
    pooled = arrow_table(
        valid_rows,
        "user_id bigint, item_id bigint, rating double, ts bigint, genres string",
    )
    query = evaluation_sql.build_leaderboard_query("used AS (SELECT * FROM pooled)")
    assert_rows(ledger, run_sql(tmp_path, query, pooled=pooled))
    assert mtimes_after_crash.items() <= get_file_mtimes(output_dir).items()
    (ledger_file,) = (output_dir / "rmse_ledger").glob("*.tsv")
    assert ledger_file.read_text().startswith(
        "step\tmethod\trmse\trmse_drop\ttotal_drop\n1\tmean\t"
    )
    broken_df = spark.read.parquet(str(output_dir / "broken_archives")).select(
        "file_name"
    )
    assert_rows(broken_df, [("club-6.zip",), ("club-7.zip",), ("club-8.zip",)])


def test_reports_archives_skipped_by_spark_file_listing(spark, tmp_path):
    releases_dir = tmp_path / "releases"
    (releases_dir / "_old").mkdir(parents=True)
    for name in ("a.zip", "_b.zip", ".c.ZIP", "_old/d.zip", "_SUCCESS"):
        (releases_dir / name).write_bytes(build_zip({"ratings.dat": "1::2::3::4"}))
    (releases_dir / "empty.zip").touch()
    assert (
        ingest.ingest_release_folder(
            spark, str(releases_dir), f"{tmp_path}/out"
        ).count()
        == 1
    )
    broken_df = spark.read.parquet(f"{tmp_path}/out/broken_archives")
    expected = [
        ("_b.zip", True),
        (".c.ZIP", True),
        ("d.zip", True),
        ("empty.zip", False),
    ]
    assert_rows(broken_df.selectExpr("file_name", "error LIKE 'Hidden%'"), expected)


def test_range_reads_return_same_lines_and_detect_corruption(spark, tmp_path):
    releases_dir = tmp_path / "new releases 100%"
    releases_dir.mkdir()
    for _, name, content in odd_data.release_archives():
        (releases_dir / name).write_bytes(content)
    # In this synthetic archive, the only corrupt member is one that is not requested.
    members = {"ratings.dat": "1::2::3::4", "notes.txt": "intact"}
    (releases_dir / "notes.zip").write_bytes(
        build_zip(members, zipfile.ZIP_STORED).replace(b"ta", b"TA")
    )
    releases = unpack(read_archives(spark, str(releases_dir), whole_bytes=0))
    assert_rows(
        releases.lines().drop("archive_id"),
        [row[1:] for row in _expected_member_lines()],
    )
    expected_broken = ["club-6.zip", "club-7.zip", "club-8.zip", "notes.zip"]
    assert_rows(releases.broken().select("file_name"), zip(expected_broken))


def test_members_of_archive_over_2_gb_are_decompressed_in_separate_tasks(
    spark, tmp_path
):
    # Use a sparse file to place the members at a 3 GB offset without using that disk space.
    with open(tmp_path / "huge.zip", "wb") as file:
        file.seek(3 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("a/ratings.dat", "1::2::3::4\n")
            archive.writestr("a/movies.dat", "2::Huge::Drama\n")
    (tmp_path / "small.zip").write_bytes(build_zip({"ratings.dat": "5::2::1::6"}))

    large_zip_uris = [f"file:{tmp_path}/huge.zip"]
    blocks = read_zip_members(spark, large_zip_uris, ["ratings.dat", "movies.dat"], 100)
    member_partitions = blocks.selectExpr("member", "spark_partition_id()")
    assert_rows(member_partitions, [("a/ratings.dat", 0), ("a/movies.dat", 1)])
    ingested_df = ingest.ingest_release_folder(spark, str(tmp_path)).drop("archive_id")
    assert_rows(
        ingested_df, [(1, 2, 3.0, 4, "Huge", "Drama"), (5, 2, 1.0, 6, None, None)]
    )


def test_corruption_yields_error_row_but_storage_failure_raises(tmp_path):
    # Corrupt each byte of a small synthetic archive in turn.
    valid_zip = build_zip({"ratings.dat": "1::2::3::4\n" * 5})
    path = tmp_path / "a.zip"
    for i in range(len(valid_zip)):
        corrupt_zip = valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
        path.write_bytes(corrupt_zip)
        in_memory = list(unzip.read_verified_blocks(corrupt_zip, ["ratings.dat"], 999))
        streamed = list(
            unzip.stream_archive_blocks(f"file:{path}", None, ["ratings.dat"], 999)
        )
        assert [block.get("text") for block in streamed] == [
            block.get("text") for block in in_memory
        ]
    with pytest.raises(unzip.StorageReadError):
        list(
            unzip.stream_archive_blocks(
                f"file:{tmp_path}/gone.zip", [0], ["ratings.dat"], 999
            )
        )
