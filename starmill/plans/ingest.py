"""Jobs that ingest text files and zipped releases, and that store or export ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses.catalogue import join_catalogue, join_catalogue_entries
from starmill.analyses.films import FILM_REPORT_SCHEMA, film_report
from starmill.analyses.popularity import DEFAULT_TOP_K, get_most_rated
from starmill.models.effects import item_effect_table
from starmill.sources import text
from starmill.sources.archives import (
    MAX_WHOLE_FILE_BYTES,
    ParsedReleases,
    parse_releases,
    read_archives,
    unpack,
)
from starmill.sources.tables import (
    read_catalogue,
    read_table,
    read_usable_ratings,
    table_path,
    table_paths,
)
from starmill.storage.outputs import OutputFolder

# Each release has its own catalogue, so the join key includes the archive id.
_RELEASE_KEYS = ("archive_id", "item_id")


def load_rating_folder(
    spark: SparkSession, ratings_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a folder of rating files into four typed columns.

    Malformed lines are written verbatim to ``rejected_lines`` with the rejection reason.
    """
    parsed = text.parse_rating_lines(text.read_lines(spark, ratings_dir))
    output = OutputFolder.open(spark, output_dir, [ratings_dir])
    output.table("rejected_lines", lambda: parsed.rejected)
    return parsed.rows.drop("file_name")


def load_catalogue_folder(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Parse a folder of catalogue files into three fields per line; invalid ids become null."""
    return text.split_catalogue_fields(text.read_lines(spark, catalogue_dir)).drop(
        "file_name"
    )


def ingest_text_folders(
    spark: SparkSession,
    ratings_dir: str,
    catalogue_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load folders of rating and catalogue files into the ``ratings`` table, with film metadata.

    Duplicate catalogue entries duplicate a film's ratings. Malformed lines go to ``rejected_lines``.
    """
    ratings = text.parse_rating_lines(text.read_lines(spark, ratings_dir))
    films = text.parse_catalogue_lines(text.read_lines(spark, catalogue_dir))
    output = OutputFolder.open(spark, output_dir, [ratings_dir, catalogue_dir])
    output.table("rejected_lines", lambda: ratings.rejected.unionByName(films.rejected))
    rating_rows = ratings.rows.drop("file_name")
    catalogue_entries = films.rows.drop("file_name")
    return output.table(
        "ratings", lambda: join_catalogue_entries(rating_rows, catalogue_entries)
    )


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed rating lines with the rejection reason so they can be fixed upstream."""
    lines = read_table(spark, data_dir, "rating_lines")
    output = OutputFolder.open(spark, output_dir, table_paths(data_dir, "rating_lines"))
    return output.table("quarantine", lambda: text.bad_rating_lines(lines))


def archive_member_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines of the rating and catalogue files in every readable release archive.

    Unreadable archives are recorded in ``broken_archives``.
    """
    archive_dir = table_path(data_dir, "release_archives")
    releases = unpack(read_archives(spark, archive_dir))
    OutputFolder.open(spark, output_dir, [archive_dir]).table(
        "broken_archives", releases.broken
    )
    return releases.lines()


def _write_table_from_releases(
    archive_dir: str,
    output: OutputFolder,
    table_name: str,
    build_table: Callable[[ParsedReleases], DataFrame],
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Write ``table_name`` from the releases, plus ``broken_archives`` and ``rejected_lines``."""
    builders = {
        table_name: build_table,
        "broken_archives": ParsedReleases.broken,
        "rejected_lines": ParsedReleases.rejected_lines,
    }

    def load_releases() -> ParsedReleases:
        return parse_releases(read_archives(output.spark, archive_dir, whole_bytes))

    return output.tables_from(load_releases, builders)[table_name]


def store_releases(
    archive_dir: str, output: OutputFolder, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Write ``broken_archives``, ``rejected_lines`` and ``ratings``, and return ``ratings``."""

    def build_ratings(releases: ParsedReleases) -> DataFrame:
        return join_catalogue_entries(
            releases.ratings(), releases.films(), _RELEASE_KEYS
        )

    return _write_table_from_releases(
        archive_dir, output, "ratings", build_ratings, whole_bytes
    )


def ingest_release_folder(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Load a folder of zipped releases into the ``ratings`` table, with titles and genres.

    Members of archives larger than ``whole_bytes`` are read and decompressed in separate tasks.
    """
    output = OutputFolder.open(spark, output_dir, [archive_dir])
    return store_releases(archive_dir, output, whole_bytes)


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded releases into the ``ratings`` table, with titles and genres."""
    return ingest_release_folder(
        spark, table_path(data_dir, "release_archives"), output_dir
    )


def archives_to_top_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank the titles in the uploaded releases by rating count, keeping ties."""
    archive_dir = table_path(data_dir, "release_archives")
    output = OutputFolder.open(spark, output_dir, [archive_dir], {"k": k})

    def rank_titles(releases: ParsedReleases) -> DataFrame:
        rating_counts = (
            releases.ratings().groupBy(*_RELEASE_KEYS).agg(F.count("*").alias("n"))
        )
        entry_counts = releases.films().groupBy(*_RELEASE_KEYS, "title").count()
        title_counts = rating_counts.join(entry_counts, list(_RELEASE_KEYS), "left")
        title_counts = title_counts.selectExpr("title", "n * coalesce(count, 1) AS n")
        return get_most_rated(title_counts, "title", k)

    return _write_table_from_releases(archive_dir, output, "top_titles", rank_titles)


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rating rows, including incomplete ones, enriched with title and genres."""
    ratings = read_table(spark, data_dir, "ratings")
    catalogue = read_catalogue(spark, data_dir)
    output = OutputFolder.open(
        spark, output_dir, table_paths(data_dir, "ratings", "movies")
    )
    return output.table("enriched", lambda: join_catalogue(ratings, catalogue))


def export_item_report_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each film's rating count and effect as TSV, and read it back."""
    item_effects = item_effect_table(read_usable_ratings(spark, data_dir))
    report = film_report(item_effects, read_catalogue(spark, data_dir))
    output = OutputFolder.open(
        spark, output_dir, table_paths(data_dir, "ratings", "movies")
    )
    return output.tsv("film_report", FILM_REPORT_SCHEMA, lambda: report)
