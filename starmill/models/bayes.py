"""A binary Gaussian Bayes classifier on ratings, and per-user normal densities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numeric import normal_density, sample_sd
from starmill.kernels.polynomial import f_test
from starmill.operators.joins import lookup
from starmill.operators.regression import REGRESSION_SCHEMA, fit_polynomial
from starmill.sources.tables import create_small_table
from starmill.storage.scratch import materialize

# The rating whose prevalence is the prior, and the degree of the polynomial for the posterior.
EVENT_RATING = 1.0
POSTERIOR_DEGREE = 6

_CURVE_SCHEMA = "rating double, n bigint, posterior double, fitted double, label string"
_F_TEST_SCHEMA = "n bigint, r2 double, f_stat double, p_value double"


@dataclass(frozen=True)
class Normal:
    """A normal distribution. The density is undefined if ``sd`` is None or zero."""

    mean: float | None
    sd: float | None

    def density(self, x: Column) -> Column:
        """Return the density at ``x``, or null if it is undefined."""
        return normal_density(
            x, F.lit(self.mean).cast("double"), F.lit(self.sd).cast("double")
        )


@dataclass(frozen=True)
class BayesRule:
    """An event's ``prior`` probability and the two class-conditional rating distributions."""

    prior: float | None
    event: Normal
    other: Normal

    def posterior(self, rating: Column) -> Column:
        """Return the probability of the event given a rating, or null if it is undefined."""
        prior = F.lit(self.prior).cast("double")
        joint_density = self.event.density(rating) * prior
        return F.try_divide(
            joint_density, joint_density + self.other.density(rating) * (1 - prior)
        )


def fit_bayes_rule(
    train: DataFrame,
    users: tuple[int | None, int | None] = (None, None),
    event_rating: float = EVENT_RATING,
) -> BayesRule:
    """Fit the prior as the proportion of ``event_rating``, and each class from one user's ratings.

    ``users`` holds the user IDs for the positive and negative class. They default to the second and
    third smallest IDs.
    """
    if None in users:
        first_users = train.select("user_id").distinct().orderBy("user_id").take(3)
        default_users = ([row.user_id for row in first_users] + [None] * 3)[1:3]
        users = [
            default if user is None else user
            for user, default in zip(users, default_users)
        ]
    class_ratings = [
        F.when(F.col("user_id") == F.lit(user), F.col("rating")) for user in users
    ]
    prior, event_stats, other_stats = train.agg(
        F.avg((F.col("rating") == event_rating).cast("double")),
        *(F.struct(F.avg(rating), sample_sd(rating)) for rating in class_ratings),
    ).first()
    return BayesRule(prior, Normal(*event_stats), Normal(*other_stats))


def posterior_points(rule: BayesRule, ratings: DataFrame) -> DataFrame:
    """Return regression input: each distinct rating ``x``, its count ``n`` and posterior ``y``."""
    counts = ratings.groupBy(F.col("rating").alias("x")).agg(F.count("*").alias("n"))
    return materialize(counts.withColumn("y", rule.posterior(F.col("x"))), "posteriors")


def posterior_polynomial(
    points: DataFrame, degree: int = POSTERIOR_DEGREE
) -> DataFrame:
    """Return the posterior and its least-squares polynomial fit; empty if the fit is not unique."""
    regression = fit_polynomial(points, degree)
    if regression is None:
        return points.sparkSession.createDataFrame([], _CURVE_SCHEMA)
    curve = regression.points.selectExpr("x AS rating", "n", "y AS posterior", "fitted")
    return curve.withColumn("label", F.lit(regression.label()))


def posterior_regression(
    points: DataFrame, degree: int = POSTERIOR_DEGREE
) -> DataFrame:
    """Summarize the polynomial fit; empty unless distinct ratings outnumber its coefficients."""
    regression = fit_polynomial(points, degree, spare=1)
    if regression is None:
        return points.sparkSession.createDataFrame([], REGRESSION_SCHEMA)
    return regression.summary()


def posterior_significance(points: DataFrame) -> DataFrame:
    """Return the overall F-test of the polynomial fit; empty if the posterior is constant."""
    spark = points.sparkSession
    has_variance = points.selectExpr("min(y) < max(y)").first()[0]
    regression = (
        fit_polynomial(points, POSTERIOR_DEGREE, spare=1) if has_variance else None
    )
    if regression is None:
        return spark.createDataFrame([], _F_TEST_SCHEMA)
    columns = {name: [value] for name, value in f_test(regression.fit).items()}
    return create_small_table(spark, columns, _F_TEST_SCHEMA)


def user_distributions(ratings: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean_rating`` and sample ``sd`` per user. Supports streaming input."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean_rating"),
        sample_sd("rating").alias("sd"),
    )


def user_densities(train: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ``density`` of each rating under its user's normal distribution in ``train``."""
    user_stats = user_distributions(train).filter(F.col("sd") > 0).drop("n")
    density = normal_density(F.col("rating"), F.col("mean_rating"), F.col("sd"))
    return lookup(ratings, {"user_id": user_stats}).select(
        *ratings.columns, density.alias("density")
    )
