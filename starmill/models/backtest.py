"""Walk-forward backtesting of the regularized item and user effects model."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import seconds_to_year
from starmill.models.effects import DEFAULT_PENALTY, rating_totals
from starmill.operators.blocks import in_blocks, detach_from_blocks
from starmill.operators.joins import lookup
from starmill.sources.tables import create_small_table
from starmill.storage.scratch import materialize


def _cumulative_film_totals(film_years: DataFrame) -> DataFrame:
    """Return each film's rating count ``n``, sorted rating years and cumulative totals by year."""
    window = Window.partitionBy("item_id").orderBy("year")
    cumulative = film_years.withColumns(
        {name: F.sum(name).over(window) for name in ("n", "total")}
    )
    history = F.sort_array(F.collect_list(F.struct("year", "n", "total"))).alias("h")
    films = cumulative.groupBy("item_id").agg(F.max("n").alias("n"), history)
    return films.selectExpr(
        "item_id", "n", "h.year AS years", "h.n AS ns", "h.total AS totals"
    )


def _training_stats_by_year(film_years: DataFrame) -> DataFrame:
    """Return the count and mean of all earlier ratings for each ``target`` year after the first."""
    yearly_totals = sorted(
        film_years.groupBy("year").agg(F.sum("n"), F.sum("total")).collect()
    )
    counts = list(accumulate(n for _, n, _ in yearly_totals[:-1]))
    totals = accumulate(total for _, _, total in yearly_totals[:-1])
    stats = {
        "target": [year for year, _, _ in yearly_totals[1:]],
        "n_train": counts,
        "mu": [total / n for total, n in zip(totals, counts)],
    }
    return create_small_table(
        film_years.sparkSession, stats, "target int, n_train bigint, mu double"
    )


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Compute the RMSE on each year's ratings of a model fitted on all earlier years.

    All years are fitted in one pass. A rating is a test row in its own year and a training row in
    each later year in which its user is active. Aggregating both by user and year yields the user
    effect and squared error together, which avoids joining the user effects back.

    Ratings whose year overflows a 32-bit integer are excluded from training and testing. If there
    are any, their count is reported in a row with a null ``rating_year``.
    """
    df = ratings.select(
        "user_id", "item_id", "rating", seconds_to_year(F.col("ts")).alias("year")
    )
    with in_blocks(df) as blocks:
        return detach_from_blocks(blocks, _yearly_errors(blocks, penalty), "backtest")


def _yearly_errors(ratings: DataFrame, penalty: float) -> DataFrame:
    totals = materialize(rating_totals(ratings, "item_id", "year"), "film-years")
    film_years = totals.filter("year IS NOT NULL")
    user_years = rating_totals(ratings, "user_id", "year").groupBy("user_id")
    activity = user_years.agg(
        F.sum("n").alias("n"), F.collect_list("year").alias("active")
    )
    lookups = {
        "item_id": materialize(_cumulative_film_totals(film_years), "film-histories"),
        "user_id": materialize(activity, "user-years"),
    }
    # The training stats have one row per calendar year, so they are small enough to broadcast.
    samples = (
        lookup(
            ratings,
            {key: table.drop("n") for key, table in lookups.items()},
            counts=lookups,
        )
        .withColumn("target", F.explode("active"))
        .filter("target >= year")
        .join(F.broadcast(_training_stats_by_year(film_years)), "target")
    )

    # The target's position or insertion point in the film's years locates the latest prior year.
    insert_position = "array_position(sort_array(array_append(years, target)), target)"
    prior_index = f"int(coalesce(nullif(array_position(years, target), 0), {insert_position})) - 2"
    b_i = f"(get(totals, last) - get(ns, last) * mu) / (get(ns, last) + {float(penalty)}D)"
    samples = (
        samples.withColumn("last", F.expr(prior_index))
        .withColumn("b_i", F.expr(b_i))
        .selectExpr(
            "*", "rating - mu - coalesce(b_i, 0) AS r", "year = target AS tested"
        )
    )
    user_stats = samples.groupBy("user_id", "target", "n_train").agg(
        F.expr(
            f"sum(IF(tested, NULL, r)) / (count_if(NOT tested) + {float(penalty)}D) AS b_u"
        ),
        F.expr("count_if(tested) AS n"),
        F.expr("count_if(tested AND b_i IS NULL) AS new_films"),
        F.expr("sum(IF(tested, r, 0)) AS r"),
        F.expr("sum(IF(tested, r * r, 0)) AS rr"),
    )
    sum_squared_errors = "sum(rr + coalesce(n * b_u * b_u - 2 * b_u * r, 0))"
    metrics = user_stats.groupBy(F.col("target").alias("rating_year"), "n_train").agg(
        F.sum("n").alias("n"),
        F.expr("sum(IF(b_u IS NULL, n, new_films)) AS n_cold"),
        F.expr(f"sqrt(greatest({sum_squared_errors}, 0) / sum(n)) AS rmse"),
    )
    undated = totals.filter("year IS NULL").groupBy(F.col("year").alias("rating_year"))
    return metrics.unionByName(
        undated.agg(F.sum("n").alias("n")), allowMissingColumns=True
    )
