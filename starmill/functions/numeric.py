"""Numeric and statistical column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def normal_density(x: Column, mean: Column, sd: Column) -> Column:
    """Evaluate the normal density at ``x``; null unless ``sd`` is positive."""
    z = (x - mean) / sd
    return F.when(sd > 0, F.exp(-z * z / 2) / (sd * math.sqrt(2 * math.pi)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_power_of_ten(count: Column) -> Column:
    """Round a positive integer down to a power of ten."""
    return F.rpad(F.lit("1"), F.length(count.cast("string")), "0").cast("long")


def root_mean_square(error: Column) -> Column:
    """Aggregate ``error`` to its root mean square, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def sample_sd(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation; null for one value, exactly 0 for equal values."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))
