"""Table inspection: column profiles, head and tail previews, and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.analyses.catalogue import aggregate_by_film
from starmill.operators.blocks import (
    BLOCK,
    block_count,
    block_keys,
    in_blocks,
    detach_from_blocks,
)
from starmill.operators.columns import profile
from starmill.operators.ranking import top_and_bottom_k, top_k_rows
from starmill.operators.stacking import aggregate_to_rows, union_with_label
from starmill.sources.tables import RATING_COLUMNS, RATING_SCALE

_RATING_ORDER = ["user_id", "item_id", "ts", "rating"]


def profile_tables(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Profile the columns of the ratings, the catalogue and their join, labelled by ``table_name``."""
    # Only nullness matters, so the join needs just one weighted row per film and null pattern.
    null_masks = [
        F.when(F.col(name).isNotNull(), F.lit(0).cast(data_type)).alias(name)
        for name, data_type in ratings.dtypes
        if name != "item_id"
    ]
    null_patterns = (
        ratings.groupBy("item_id", *null_masks)
        .count()
        .select(*ratings.columns, "count")
    )
    joined = null_patterns.join(catalogue, "item_id", "left")
    joined = joined.select(
        *ratings.columns, *catalogue.drop("item_id").columns, "count"
    )
    profiles = {
        "ratings": profile(null_patterns, weight="count"),
        "movies": profile(catalogue),
        "enriched": profile(joined, weight="count"),
    }
    return union_with_label(profiles, "table_name")


def get_head_and_tail(df: DataFrame, order_by: Sequence[str], k: int = 6) -> DataFrame:
    """Return the first and last ``k`` rows, sorted nulls last. ``place`` is the rank from each end."""
    orderings = {
        "head": [F.asc_nulls_last(name) for name in order_by],
        "tail": [F.desc_nulls_first(name) for name in order_by],
    }
    return top_and_bottom_k(df, orderings, k)


def get_ratings_head_and_tail(
    ratings: DataFrame, catalogue: DataFrame, k: int = 6
) -> DataFrame:
    """Return the first and last ``k`` ratings by user, film and timestamp, with title and genres."""
    preview = get_head_and_tail(ratings, _RATING_ORDER, k)
    return preview.join(catalogue, "item_id", "left").select(
        *preview.columns, "title", "genres"
    )


def get_first_ratings(
    ratings: DataFrame, catalogue: DataFrame, k: int = 6
) -> DataFrame:
    """Return the first ``k`` valid ratings by user, film and timestamp, with title and genres."""
    first_ratings = top_k_rows(ratings.select(*RATING_COLUMNS), _RATING_ORDER, k)
    enriched = first_ratings.join(catalogue, "item_id", "left").orderBy("place")
    return enriched.select(*RATING_COLUMNS, "title", "genres")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per column value as ``n``. Each task holds at most about one block's values."""
    counts = df.groupBy(block_keys(df, column)).agg(F.count("*").alias("n"))
    if n_blocks := block_count(df):
        repartitioned = counts.drop(BLOCK).repartition(n_blocks, column)
        counts = repartitioned.groupBy(column).agg(F.sum("n").alias("n"))
    return counts


def summarise_columns(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the type and the row, null and exact distinct counts of each enriched ratings column.

    Catalogue columns are counted from per-film aggregates to avoid copying text to every rating.
    """
    dtypes = dict([*ratings.select(*RATING_COLUMNS).dtypes, *catalogue.dtypes])

    def build_summary(name: str, n_distinct: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(list(dtypes).index(name) + 1).alias("column_no"),
            F.lit(dtypes[name]).alias("data_type"),
            F.zeroifnull(F.sum("n")).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull(name), F.col("n")))).alias("n_null"),
            n_distinct.alias("n_distinct"),
        )

    rating_cols = [name for name in dtypes if name not in catalogue.columns]
    with in_blocks(ratings.select(rating_cols)) as df:
        summaries = (
            aggregate_to_rows(
                _value_counts(df, name), [build_summary(name, F.count(name))]
            )
            for name in rating_cols
        )
        ratings_summary = detach_from_blocks(
            df, reduce(DataFrame.union, summaries), "overview"
        )
    catalogue_aggs = [
        build_summary(name, F.count_distinct(name)) for name in catalogue.columns
    ]
    return ratings_summary.union(
        aggregate_to_rows(aggregate_by_film(ratings, catalogue), catalogue_aggs)
    )


def quality_report(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Run data quality checks and return ``n_rows`` per ``check_name``. A row may fail several."""
    n, rating = F.col("n"), F.col("rating")
    row_checks = {
        "null_rating": rating.isNull(),
        "null_ts": F.col("ts").isNull(),
        "off_scale": ~rating.isin(*RATING_SCALE),
    }
    sums = [F.sum(name).alias(name) for name in ("n", "distinct_rows", *row_checks)]
    film_counts = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("n"), F.lit(1).alias("distinct_rows"))
        .withColumns(
            {name: F.when(is_invalid, n) for name, is_invalid in row_checks.items()}
        )
        .groupBy("item_id", "user_id")
        .agg(*sums)
        .groupBy("item_id")
        .agg(F.count("*").alias("pairs"), *sums)
    )
    title_flags = catalogue.select(
        "item_id", F.col("title").isNotNull().alias("titled")
    )
    checks = {
        "total": n,
        **{name: F.col(name) for name in row_checks},
        "unlisted_item": F.when(F.col("titled").isNull(), n),
        "null_title": F.when(F.col("titled"), 0).otherwise(n),
        "repeated_row": n - F.col("distinct_rows"),
        "repeated_pair": n - F.col("pairs"),
    }
    check_aggs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(count), F.lit(0)).alias("n_rows"),
        )
        for name, count in checks.items()
    ]
    return aggregate_to_rows(
        film_counts.join(title_flags, "item_id", "left"), check_aggs
    )
