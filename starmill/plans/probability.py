"""Jobs that compute probabilities and densities for holdout ratings.

The prior of the Bayes rule is the share of ``event_rating``. Its two classes are the ratings of
``event_user`` and ``other_user``, by default the second and third smallest user ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.models import bayes
from starmill.models.bayes import EVENT_RATING
from starmill.models.one_star import FEATURE_LIMIT, FEATURE_STEP, fit_event_model
from starmill.operators.split import stratified_holdout
from starmill.plans.splits import read_split
from starmill.sources.tables import RATING_COLUMNS, read_usable_ratings


def _get_train_and_holdout(
    spark: SparkSession, data_dir: str, split_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the stratified train and holdout sets. These jobs need no rows moved back to train."""
    if split_dir is None:
        flagged_ratings = stratified_holdout(read_usable_ratings(spark, data_dir))
        train = flagged_ratings.filter("NOT is_holdout")
        holdout = flagged_ratings.filter("is_holdout")
    else:
        split = read_split(spark, data_dir, split_dir)
        train, holdout = split.undrawn, split.holdout
    return train.select(*RATING_COLUMNS), holdout.select(*RATING_COLUMNS)


def _posterior_points(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None,
    event_rating: float,
    users: tuple[int | None, int | None],
) -> DataFrame:
    train, holdout = _get_train_and_holdout(spark, data_dir, split_dir)
    return bayes.posterior_points(
        bayes.fit_bayes_rule(train, users, event_rating), holdout
    )


def bayes_posterior(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    event_rating: float = EVENT_RATING,
    event_user: int | None = None,
    other_user: int | None = None,
) -> DataFrame:
    """Apply the two-class Gaussian Bayes rule to every holdout rating."""
    train, holdout = _get_train_and_holdout(spark, data_dir, split_dir)
    rule = bayes.fit_bayes_rule(train, (event_user, other_user), event_rating)
    return holdout.withColumn("posterior", rule.posterior(F.col("rating")))


def posterior_curve(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    event_rating: float = EVENT_RATING,
    event_user: int | None = None,
    other_user: int | None = None,
) -> DataFrame:
    """Fit a degree-6 polynomial in the rating to the posterior and return its equation."""
    points = _posterior_points(
        spark, data_dir, split_dir, event_rating, (event_user, other_user)
    )
    return bayes.posterior_polynomial(points)


def posterior_fit_summary(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    event_rating: float = EVENT_RATING,
    event_user: int | None = None,
    other_user: int | None = None,
) -> DataFrame:
    """Summarize the degree-6 regression of the posterior on the rating over all holdout rows."""
    points = _posterior_points(
        spark, data_dir, split_dir, event_rating, (event_user, other_user)
    )
    return bayes.posterior_regression(points).drop("r2", "f_stat")


def posterior_f_test(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    event_rating: float = EVENT_RATING,
    event_user: int | None = None,
    other_user: int | None = None,
) -> DataFrame:
    """Run an F-test of the degree-6 posterior fit against an intercept-only model."""
    points = _posterior_points(
        spark, data_dir, split_dir, event_rating, (event_user, other_user)
    )
    return bayes.posterior_significance(points)


def holdout_user_densities(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the density of each holdout rating under its user's fitted normal distribution."""
    return bayes.user_densities(*_get_train_and_holdout(spark, data_dir, split_dir))


def one_star_probability(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    feature_limit: float = FEATURE_LIMIT,
    feature_step: float = FEATURE_STEP,
) -> DataFrame:
    """Fit on the training set and predict the one-star probability of every validation row.

    The features are film and user effects, in stars, and a yearly log ratio. They are clipped to
    +/- ``feature_limit`` and, for training, quantized to ``feature_step``, which bounds the
    cost of the fit. A limit of inf and a step of 0 disable clipping and quantization.
    """
    split = read_split(spark, data_dir, split_dir)
    model = fit_event_model(
        split.train, feature_limit=feature_limit, feature_step=feature_step
    )
    return model.predict(split.validation.select(*RATING_COLUMNS))
