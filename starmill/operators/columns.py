"""Column-level statistics: profiles, summaries and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from starmill.functions.numeric import clamp, is_finite
from starmill.operators.boxplots import QUARTILES
from starmill.operators.selection import quantile_ranks, select_ranks
from starmill.operators.stacking import aggregate_to_rows
from starmill.session import shuffle_partitions
from starmill.sources.tables import create_small_table

SUMMARY_COLUMNS = ("n", "min_value", "q1", "median", "mean_value", "q3", "max_value")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, including IDs."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the position, data type, row count and null count of each column.

    ``weight`` names a frequency weight column, which is excluded from the profile.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    columns = [(name, data_type) for name, data_type in df.dtypes if name != weight]

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    records = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            sum_or_zero(row_weight).alias("n_rows"),
            sum_or_zero(F.when(F.col(name).isNull(), row_weight)).alias("n_null"),
        )
        for position, (name, data_type) in enumerate(columns, start=1)
    ]
    return aggregate_to_rows(df, records)


def _basic_stats(name: str) -> list[Column]:
    value = F.col(name).cast("double")
    return [
        F.count(value).alias("n"),
        F.min(value).alias("min_value"),
        F.avg(value).alias("mean_value"),
        F.max(value).alias("max_value"),
    ]


def summarize(tables: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Compute the count, min, max, mean and exact quartiles of each numeric column in ``tables``.

    Table names are returned in ``label_col``. Non-finite values and columns with no values are
    excluded. The tables are scanned a few times but never shuffled.
    """
    series, values = [], None
    for table_name, df in tables.items():
        names = numeric_columns(df)
        exploded = F.posexplode(
            F.array(*(F.col(name).cast("double") for name in names))
        )
        unpivoted = df.select(exploded.alias("position", "value")).selectExpr(
            f"position + {len(series)} AS series", "value", "1L AS n"
        )
        values = unpivoted if values is None else values.unionByName(unpivoted)
        series += [(table_name, name) for name in names]
    values = values.filter(is_finite(F.col("value")))

    order_stats = select_ranks(values, quantile_ranks(list(QUARTILES.values())))
    quantiles = create_small_table(
        values.sparkSession,
        {
            "series": list(order_stats),
            label_col: [series[index][0] for index in order_stats],
            "column_name": [series[index][1] for index in order_stats],
            **{
                name: [s.quantile(p) for s in order_stats.values()]
                for name, p in QUARTILES.items()
            },
        },
        f"series int, `{label_col}` string, column_name string, "
        + ", ".join(f"{name} double" for name in QUARTILES),
    )
    stats = values.groupBy("series").agg(*_basic_stats("value"))
    return stats.join(quantiles, "series").select(
        label_col, "column_name", *SUMMARY_COLUMNS
    )


def summarize_approximately(df: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Summarize each numeric column in one pass, with a quartile rank error of ``n / accuracy``."""
    records = [
        F.struct(
            F.lit(name).alias("column_name"),
            *_basic_stats(name),
            F.percentile_approx(
                F.col(name).cast("double"), list(QUARTILES.values()), accuracy
            ).alias("quartiles"),
        )
        for name in numeric_columns(df)
    ]
    quartiles = {name: F.get("quartiles", k) for k, name in enumerate(QUARTILES)}
    # One task merges all sketches, so their number must scale with cluster size, not data size.
    spark = df.sparkSession
    df = df.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    summary = aggregate_to_rows(df, records).withColumns(quartiles)
    return summary.select("column_name", *SUMMARY_COLUMNS)


def shift_and_cast_to_double(df: DataFrame) -> dict[str, Column]:
    """Cast columns to double, shifting integers by their first value so large IDs stay distinct."""
    integral_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    first_row = df.select(*integral_cols).first() if integral_cols else None
    offsets = first_row.asDict() if first_row else {}

    def shift_column(name: str) -> Column:
        offset = F.lit(offsets.get(name) or 0)
        shifted = F.try_subtract(name, offset).cast("double")
        return F.coalesce(shifted, F.col(name).cast("double") - offset)

    return {name: shift_column(name) for name in df.columns}


def _correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    def build_record(pair: tuple[str, str]) -> Column:
        # Sort the pair so symmetric matrix entries share an aggregate, which Spark computes once.
        a, b = (f"`{name}`" for name in sorted(pair))
        is_defined = " AND ".join(
            f"count({c}) = count(*) AND min({c}) < max({c})" for c in (a, b)
        )
        pearson = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        return F.struct(
            F.lit(pair[0]).alias("col_a"),
            F.lit(pair[1]).alias("col_b"),
            F.expr(f"IF({is_defined}, {'1D' if a == b else pearson}, NULL) AS corr"),
        )

    shifted_df = df.withColumns(shift_and_cast_to_double(df))
    corr_df = aggregate_to_rows(shifted_df, [build_record(pair) for pair in pairs])
    return corr_df.withColumn("corr", clamp(F.col("corr"), -1.0, 1.0))


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute Pearson's ``corr`` for every ordered pair ``col_a``, ``col_b`` of numeric columns.

    The correlation is null if either column is constant or contains nulls.
    """
    names = numeric_columns(df)
    return _correlations(df.select(*names), list(product(names, names)))


def correlation_classes(
    matrix: DataFrame, names: Sequence[str], n_classes: int = 6
) -> DataFrame:
    """Correlate the ``names`` columns of a correlation matrix to find similar columns.

    ``corr_class`` assigns each result to one of ``n_classes`` equal, right-closed bins of [-1, 1].
    """
    pivoted = matrix.groupBy("col_a").pivot("col_b", list(names)).agg(F.first("corr"))
    pairs = _correlations(pivoted.select(*names), list(combinations(names, 2)))
    bin_index = F.ceil((F.col("corr") + 1) * n_classes / 2)
    return pairs.withColumn("corr_class", clamp(bin_index, 1, n_classes).cast("int"))
