"""End-to-end analysis job that builds every report table from a single train/validation split."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.analyses import films, inspection, means, popularity, spreads, trends
from starmill.analyses.catalogue import (
    aggregate_by_film,
    get_rated_genres,
    rated_titles,
)
from starmill.analyses.trends import (
    TREND_GENRES,
    TREND_START,
    WEEKLY_DEGREE,
    YEARLY_DEGREE,
)
from starmill.models import bayes, evaluation, tuning
from starmill.models.effects import (
    ALL_EFFECTS,
    DEFAULT_PENALTY,
    EffectModel,
    fit_effects,
)
from starmill.models.store import load_or_fit
from starmill.operators import columns, series
from starmill.operators.histogram import histogram
from starmill.operators.split import Split
from starmill.operators.stacking import union_with_label
from starmill.plans.splits import describe_splits, write_split
from starmill.sources.tables import is_usable, read_catalogue, read_table, table_paths
from starmill.storage.outputs import OutputFolder

TableBuilders = dict[str, Callable[[], DataFrame]]


def _overview_tables(ratings: DataFrame, catalogue: DataFrame) -> TableBuilders:
    """Return table builders that profile the full dataset, before splitting."""
    return {
        "table_profile": lambda: inspection.profile_tables(ratings, catalogue),
        "quality_report": lambda: inspection.quality_report(ratings, catalogue),
        "head_tail_ratings": lambda: inspection.get_ratings_head_and_tail(
            ratings, catalogue
        ),
        "head_tail_movies": lambda: inspection.get_head_and_tail(
            catalogue, ["item_id"]
        ),
        "film_counts": lambda: aggregate_by_film(ratings, catalogue),
        "film_value_counts": lambda: spreads.film_value_counts(
            ratings.filter(is_usable())
        ),
    }


def _train_summary_tables(
    split: Split, catalogue: DataFrame, genres: str, title: str | None, after: date
) -> TableBuilders:
    """Return table builders for training set summaries and the time series used to fit trends."""
    train = split.train

    def compute_yearly_means(column: str, value: str | None) -> DataFrame:
        return trends.compute_yearly_means_for_value(
            train, catalogue, column, value, after
        )

    def compute_title_yearly_means() -> DataFrame:
        trend_title = (
            popularity.get_most_rated_title(aggregate_by_film(train, catalogue))
            if title is None
            else title
        )
        return compute_yearly_means("title", trend_title).withColumn(
            "title", F.lit(trend_title).cast("string")
        )

    datasets = {"train": train, "validation": split.validation}
    return {
        "split_summary": lambda: columns.summarize(datasets, "split"),
        "split_overview": lambda: describe_splits(split, catalogue),
        "train_head": lambda: inspection.get_first_ratings(train, catalogue),
        "distinct_genres": lambda: get_rated_genres(
            aggregate_by_film(split.undrawn, catalogue)
        ),
        "correlation_matrix": lambda: columns.correlation_matrix(split.undrawn),
        "user_mean_histogram": lambda: means.distribution(
            bayes.user_distributions(train)
        ),
        "genre_means": lambda: means.genre_means(train, catalogue),
        "daily_means": lambda: trends.daily_means(train),
        "weekly_means": lambda: trends.weekly_means(train),
        "genre_yearly_means": lambda: compute_yearly_means("genres", genres),
        "title_yearly_means": compute_title_yearly_means,
    }


def _model_tables(
    model: EffectModel, split: Split, catalogue: DataFrame, penalties: Sequence[float]
) -> TableBuilders:
    """Return table builders for the fitted effects, prediction errors and regularization."""
    item_effects = model.effects["item_id"]
    train, validation = split.train, split.validation
    return {
        "mean_baseline": lambda: evaluation.mean_baseline(split),
        "item_effects": lambda: item_effects,
        "user_effects": lambda: model.effects["user_id"],
        "genre_effects": lambda: model.effects["genres"],
        "week_effects": model.weeks_by_date,
        "item_effect_histogram": lambda: histogram(item_effects, "b_i"),
        "largest_residuals": lambda: evaluation.get_largest_residuals(
            model, validation, catalogue
        ),
        "best_worst_items": lambda: films.get_best_and_worst_films(
            item_effects, catalogue, 0.0, titled_only=True
        ),
        "best_worst_items_regularized": lambda: films.get_best_and_worst_films(
            item_effects, catalogue, DEFAULT_PENALTY
        ),
        "shrinkage": lambda: films.shrinkage(item_effects),
        "item_lambda_sweep": lambda: tuning.sweep_item_penalty(
            model, validation, penalties
        ),
        "item_user_lambda_sweep": lambda: tuning.sweep_shared_penalty(
            model, train, validation, penalties
        ),
    }


def _bayes_tables(
    split: Split, users: tuple[int | None, int | None], event_rating: float
) -> TableBuilders:
    """Return table builders for the Bayes rule, which uses the holdout as originally sampled."""
    initial_train = split.undrawn
    holdout = split.holdout
    return {
        "user_rating_params": lambda: bayes.user_distributions(initial_train),
        "rating_prevalence": lambda: popularity.compute_rating_distribution(
            initial_train
        ),
        "posterior_points": lambda: bayes.posterior_points(
            bayes.fit_bayes_rule(initial_train, users, event_rating), holdout
        ),
    }


def _ranking_tables(
    tables: dict[str, DataFrame], catalogue: DataFrame
) -> TableBuilders:
    """Return builders for rankings and distributions that read stored aggregates, not ratings."""
    film_counts = tables["film_counts"]
    value_counts = tables["film_value_counts"]
    return {
        "rated_titles": lambda: rated_titles(film_counts),
        "top_titles": lambda: popularity.get_most_rated(film_counts, "title"),
        "top_genres": lambda: popularity.get_most_rated(film_counts, "genres"),
        "top_title_boxplots": lambda: spreads.compute_top_title_boxplots(
            value_counts, catalogue
        ),
        "top_title_outliers": lambda: spreads.count_top_title_outliers(
            value_counts, catalogue
        ),
        "first_title_boxplots": lambda: spreads.compute_first_title_boxplots(
            value_counts, catalogue
        ),
        "genre_mean_intervals": lambda: means.compute_genre_error_bars(
            tables["genre_means"]
        ),
        "genre_mean_histogram": lambda: means.distribution(tables["genre_means"]),
        "daily_mean_histogram": lambda: means.distribution(
            tables["daily_means"], column="y"
        ),
    }


def _fit_tables(
    tables: dict[str, DataFrame], numeric_columns: list[str]
) -> TableBuilders:
    """Return table builders for curves and summaries fitted to stored aggregates."""
    weekly_means = tables["weekly_means"]
    matrix = tables["correlation_matrix"]
    genre_means = tables["genre_yearly_means"]
    title_means = tables["title_yearly_means"]
    return {
        "correlation_classes": lambda: columns.correlation_classes(
            matrix, numeric_columns
        ),
        "weekly_loess_trend": lambda: series.loess_curves(weekly_means),
        "weekly_polynomial_fit": lambda: series.polynomial_summaries(
            weekly_means, WEEKLY_DEGREE
        ),
        "weekly_polynomial_trend": lambda: series.polynomial_curves(
            weekly_means, WEEKLY_DEGREE
        ),
        "genre_yearly_trend": lambda: series.polynomial_curves(
            genre_means, YEARLY_DEGREE
        ),
        "title_yearly_trend": lambda: series.polynomial_curves(
            title_means, YEARLY_DEGREE
        ),
        "trend_equations": lambda: trends.label_trends(
            weekly_means, genre_means, title_means
        ),
        "posterior_curve": lambda: bayes.posterior_polynomial(
            tables["posterior_points"]
        ),
        "posterior_fit_summary": lambda: bayes.posterior_regression(
            tables["posterior_points"]
        ),
        "posterior_f_test": lambda: bayes.posterior_significance(
            tables["posterior_points"]
        ),
    }


def analysis_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    genres: str = TREND_GENRES,
    title: str | None = None,
    after: date = TREND_START,
    penalties: Sequence[float] = tuning.PENALTIES,
    event_rating: float = bayes.EVENT_RATING,
    event_user: int | None = None,
    other_user: int | None = None,
) -> DataFrame:
    """Write the tables for all report charts and listings, and return their row counts.

    The split and model are computed once and stored with the tables. A rerun writes only missing
    outputs. ``genres`` and ``title`` (default: the most-rated title) select the two yearly trends,
    which use dates later than ``after``. ``penalties`` is the grid for the regularization sweeps.
    ``event_rating``, ``event_user`` and ``other_user`` set the Bayes rule's event and two classes.
    """
    users = (event_user, other_user)
    settings = {
        "trends": [genres, title, after],
        "grid": penalties,
        "bayes": [event_rating, users],
    }
    input_paths = table_paths(data_dir, "ratings", "movies")
    output = OutputFolder.open(spark, output_dir, input_paths, settings)
    ratings = read_table(spark, data_dir, "ratings")
    catalogue = read_catalogue(spark, data_dir)
    split = write_split(ratings.filter(is_usable()), output)
    model = load_or_fit(
        spark,
        output.location("model"),
        lambda: fit_effects(split.train, ALL_EFFECTS, catalogue=catalogue),
    )

    tables = {"train": split.train, "validation": split.validation}
    tables |= output.tables(
        _overview_tables(ratings, catalogue)
        | _model_tables(model, split, catalogue, penalties)
        | _train_summary_tables(split, catalogue, genres, title, after)
        | _bayes_tables(split, users, event_rating)
    )
    numeric_columns = columns.numeric_columns(ratings)
    tables |= output.tables(
        _ranking_tables(tables, catalogue) | _fit_tables(tables, numeric_columns)
    )
    sweep = tables["item_user_lambda_sweep"]
    tables["rmse_ledger"] = output.tsv(
        "rmse_ledger",
        evaluation.LEDGER_SCHEMA,
        lambda: evaluation.leaderboard(model, split.validation, sweep, catalogue),
    )

    row_counts = {
        name: table.selectExpr("count(*) AS n_rows") for name, table in tables.items()
    }
    return output.table(
        "contents", lambda: union_with_label(row_counts, "table_name").repartition(1)
    )
