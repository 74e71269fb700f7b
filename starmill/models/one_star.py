"""Predict the probability that a user gives a film exactly one star.

The model is a logistic regression on three features: the film effect, the user effect, and the
rating's relative frequency that year, since the rating scale changes over time. Training uses
leave-one-out effects that exclude each row's own rating. Otherwise target leakage would make the
regression overweight the effects and generalize poorly to new rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import seconds_to_year
from starmill.functions.numeric import clamp
from starmill.models.bayes import EVENT_RATING
from starmill.models.effects import DEFAULT_PENALTY, fit_effects
from starmill.operators.joins import lookup
from starmill.storage.scratch import materialize

# Pseudo-count used to smooth each year's event rate towards the overall rate.
_YEAR_PRIOR_ROWS = 200
FEATURE_LIMIT = 4.0
FEATURE_STEP = 0.1
_RIDGE = 1e-4
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class EventModel:
    """Feature lookup ``tables`` and regression ``weights`` keyed by feature name.

    Features are clamped to ``[-feature_limit, feature_limit]``, as in training.
    """

    tables: Mapping[str, DataFrame]
    weights: Mapping[str, float]
    intercept: float
    feature_limit: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, which lies strictly between 0 and 1 and ignores ``rating``."""
        limit = self.feature_limit
        terms = (
            weight * _feature(name, limit) for name, weight in self.weights.items()
        )
        log_odds = clamp(
            sum(terms, F.lit(self.intercept)), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
        return lookup(_with_year(df), self.tables).select(*df.columns, probability)


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", seconds_to_year(F.col("ts")))


def _feature(name: str, limit: float, step: float = 0.0) -> Column:
    value = clamp(F.coalesce(name, F.lit(0.0)), -limit, limit)
    return F.rint(value / step) * step if step else value


def _year_lifts(train: DataFrame) -> DataFrame:
    """Compute the log ratio of each year's smoothed event rate to the overall rate."""
    years = train.groupBy("year").agg(
        F.count("*").alias("n"), F.sum("label").alias("events")
    )
    years = materialize(years, "years")
    overall_rate = years.selectExpr("(sum(events) + 1) / (sum(n) + 2)").first()[0]
    rate = (F.col("events") + _YEAR_PRIOR_ROWS * overall_rate) / (
        F.col("n") + _YEAR_PRIOR_ROWS
    )
    return years.select("year", F.log(rate / overall_rate).alias("lift"))


def fit_event_model(
    train: DataFrame,
    event_rating: float = EVENT_RATING,
    penalty: float = DEFAULT_PENALTY,
    feature_limit: float = FEATURE_LIMIT,
    feature_step: float = FEATURE_STEP,
) -> EventModel:
    """Fit a model of the probability that a rating equals ``event_rating``.

    Features are clamped to ``[-feature_limit, feature_limit]`` and, for training, rounded to
    multiples of ``feature_step``. Every rating contributes, but the regression only iterates over a
    bounded number of weighted rows. The defaults suit a five-star scale. An infinite limit and a
    step of 0 fit on the exact features, at the cost of iterating over all ratings.
    """
    if feature_limit <= 0 or feature_step < 0:
        raise ValueError(
            "feature_limit must be positive, and feature_step not negative"
        )
    model = fit_effects(train, penalty=penalty)
    if model.n == 0:
        return EventModel({}, {}, 0.0, feature_limit)
    train = _with_year(train).withColumn(
        "label", (F.col("rating") == event_rating).cast("double")
    )
    tables = {
        "item_id": model.effects["item_id"].selectExpr("item_id", "b_i", "n AS item_n"),
        "user_id": model.effects["user_id"].selectExpr("user_id", "b_u", "n AS user_n"),
        "year": _year_lifts(train),
    }

    def leave_one_out(effect_col: str, count_col: str, row_residual: Column) -> Column:
        weight = F.col(count_col) + penalty
        return F.try_divide(F.col(effect_col) * weight - row_residual, weight - 1)

    centred = F.col("rating") - model.mu
    features = {
        "b_i": leave_one_out("b_i", "item_n", centred),
        "b_u": leave_one_out("b_u", "user_n", centred - F.col("b_i")),
        "lift": F.col("lift"),
    }
    features_df = lookup(train, tables, counts=model.effects).withColumns(features)
    binned_cols = [
        _feature(name, feature_limit, feature_step).alias(name) for name in features
    ]
    bin_counts = materialize(
        features_df.groupBy("label", *binned_cols).count(), "features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_RIDGE, tol=1e-5, family="binomial"
    )
    fitted = regression.fit(
        bin_counts.withColumn("features", array_to_vector(F.array(*features)))
    )
    weights = dict(zip(features, fitted.coefficients.toArray().tolist()))
    return EventModel(tables, weights, fitted.intercept, feature_limit)
