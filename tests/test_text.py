"""Tests for delimited text ingestion and TSV export."""

import gzip
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmill.plans import ingest
from starmill.sources import text
from starmill.sources.tsv import read_tsv, write_tsv
from tests import plain_parsing
from tests.odd_data import MOVIE_LINES, RATING_LINES, TITLES
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_file_mtimes,
    create_df,
    stopping_at,
)


def _generate_fuzz_lines(count):
    """Generate random lines from a mix of valid and malformed fields and separators."""
    rng = random.Random(3)
    fields = [
        "7",
        "12",
        " 03 ",
        "8",
        "4.5",
        "",
        " ",
        "NA",
        "N A",
        "1.",
        "9" * 19,
        "x",
        "٣",
    ]
    separators = ["::"] * 8 + ["\t", ":", ":::", "\t\t"]
    return [
        "".join(rng.choice(fields) + rng.choice(separators) for _ in range(length))
        + rng.choice([*fields, "5\n", "5\r"])
        for length in rng.choices([2, 3, 3, 4], k=count)
    ]


def test_rating_lines_are_parsed_or_rejected_with_first_error(spark):
    lines = RATING_LINES + _generate_fuzz_lines(8000)
    parsed = text.parse_rating_lines(create_df(spark, zip(lines), "line string"))
    expected = [(line, plain_parsing.rating_or_reason(line)) for line in lines]
    assert_rows(parsed.rows, [row for _, row in expected if isinstance(row, tuple)])
    assert_rows(
        parsed.rejected, [pair for pair in expected if isinstance(pair[1], str)]
    )


def test_catalogue_lines_are_split_on_first_two_separators(spark):
    lines = MOVIE_LINES + _generate_fuzz_lines(2000)
    movies_df = text.split_catalogue_fields(create_df(spark, zip(lines), "line string"))
    assert_rows(movies_df, map(plain_parsing.film, lines))


def test_read_lines_handles_line_endings_gzip_and_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.dat").write_bytes(b"one\r\n\nin\rside\nbad \xff\nlast")
    (tmp_path / "b.dat.gz").write_bytes(gzip.compress(b"packed\n"))
    expected = [("a.dat", line) for line in ("one", "", "in\rside", "bad �", "last")]
    assert_rows(
        text.read_lines(spark, str(tmp_path)), [*expected, ("b.dat.gz", "packed")]
    )


@pytest.fixture
def delivery(tmp_path):
    for name, lines in (("ratings", RATING_LINES), ("movies", MOVIE_LINES)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.dat").write_bytes("\n".join(lines[:3]).encode())
        (tmp_path / name / "2.dat").write_bytes("\r\n".join([*lines[3:], ""]).encode())
    return str(tmp_path / "ratings"), str(tmp_path / "movies")


def test_loaded_and_rejected_lines_reconcile_with_input(spark, delivery, tmp_path):
    loaded_df = ingest.load_rating_folder(spark, delivery[0], str(tmp_path / "out"))
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_lines"))
    assert_rows(loaded_df, map(plain_parsing.rating_or_reason, RATING_LINES[:6]))
    assert_rows(rejected_df.select("line"), zip(RATING_LINES[6:]))
    movies_df = ingest.load_catalogue_folder(spark, delivery[1])
    assert_rows(movies_df, map(plain_parsing.film, MOVIE_LINES))


def test_text_ingest_resumes_after_crash(
    spark, delivery, tmp_path, monkeypatch, no_broadcasts
):
    output = str(tmp_path / "out")
    with stopping_at(monkeypatch, "out/ratings"), pytest.raises(SimulatedCrash):
        ingest.ingest_text_folders(spark, *delivery, output)
    mtimes_before = get_file_mtimes(output)
    for _ in range(2):
        result_df = ingest.ingest_text_folders(spark, *delivery, output)
        assert_rows(result_df, plain_parsing.enriched(RATING_LINES, MOVIE_LINES))
    assert mtimes_before.items() <= get_file_mtimes(output).items()


def _assert_tsv_round_trip(spark, output_dir, texts):
    schema = "first string, id bigint, value double, last string"
    values = [None, 0.1 + 0.2, -1e-300, math.inf, math.nan]
    rows = [(text, k, values[k % len(values)], text) for k, text in enumerate(texts)]
    write_tsv(create_df(spark, rows, schema), str(output_dir / "tsv"))
    assert_rows(read_tsv(spark, str(output_dir / "tsv"), schema), rows, tolerance=0)


def test_tsv_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(5)
    symbols = [
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        "\0",
        " ",
        "#",
        "N",
        "n",
        "t",
        "000",
        "﻿",
        "\x85",
    ]
    random_texts = [
        "".join(rng.choices(symbols, k=rng.randint(1, 5))) for _ in range(4000)
    ]
    _assert_tsv_round_trip(spark, tmp_path, TITLES + symbols + random_texts)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.none() | st.text(), min_size=60, max_size=80))
def test_tsv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    _assert_tsv_round_trip(spark, tmp_path_factory.mktemp("tsv"), texts)


def test_tsv_has_a_header_and_one_line_per_row(spark, tmp_path):
    df = create_df(
        spark, [(1, 'a\t"b"'), (2, None), (3, "")], "id bigint, title string"
    )
    write_tsv(df.coalesce(1), str(tmp_path / "tsv"))
    (file,) = (tmp_path / "tsv").glob("*.tsv")
    assert file.read_text() == 'id\ttitle\n1\ta\\t"b"\n2\t\\N\n3\t\n'


def test_write_tsv_rejects_schema_that_allows_blank_lines(spark, tmp_path):
    with pytest.raises(ValueError, match="blank"):
        write_tsv(create_df(spark, [("",)], "title string"), str(tmp_path / "tsv"))


def test_read_lines_strips_bom_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "a.dat").write_text("\ufeff\ufeffone\n\ufefftwo\n", encoding="utf-8")
    (tmp_path / "b.dat").write_text("\ufeff\nthree", encoding="utf-8")
    lines_df = text.read_lines(spark, str(tmp_path)).select("line")
    assert_rows(lines_df, zip(["\ufeffone", "\ufefftwo", "", "three"]))
