"""Per-group polynomial regression for groups of any size.

Each task reduces its rows for a group to a small triangular QR factor. The factors are merged by
tree aggregation, first within branches of tasks and then by group. Input rows are never shuffled,
so a heavily skewed group stays distributed across the input partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.functions.numeric import is_finite
from starmill.kernels.grouped_fits import QR_FACTOR_COLUMNS, GroupedFit
from starmill.operators.series import SUMMARY_SCHEMA
from starmill.session import shuffle_partitions


def fit_polynomials(
    df: DataFrame, x: Column, y: Column, degree: int, by: Sequence[str]
) -> DataFrame:
    """Regress ``y`` on the raw powers of ``x`` and return a summary for each ``by`` group.

    Null is a valid group key. Rows where ``x`` or ``y`` is not a finite number are excluded.
    A group is omitted unless it has more than ``degree`` distinct x values and at least one
    residual degree of freedom.
    """
    if degree < 0 or not by:
        raise ValueError(
            "give a degree of at least 0, and at least one column to group by"
        )
    points = df.select(*by, x.cast("double").alias("_x"), y.cast("double").alias("_y"))
    points = points.where(is_finite(F.col("_x")) & is_finite(F.col("_y")))
    factor_schema, summary_schema = (
        StructType([*points.select(*by).schema, *StructType.fromDDL(ddl)])
        for ddl in (QR_FACTOR_COLUMNS, SUMMARY_SCHEMA)
    )
    fit = GroupedFit(
        degree, to_arrow_schema(factor_schema), to_arrow_schema(summary_schema)
    )

    # QR factors are small but CPU-intensive, so set the task count explicitly rather than by size.
    n_tasks = shuffle_partitions(df.sparkSession)
    leaf_factors = points.sortWithinPartitions(*by).mapInArrow(
        fit.factor, factor_schema
    )
    branched = leaf_factors.withColumn(
        "_branch", F.spark_partition_id() % math.isqrt(n_tasks)
    )
    branched = branched.repartition(n_tasks, *by, "_branch").drop("_branch")
    branch_factors = branched.sortWithinPartitions(*by).mapInArrow(
        fit.merge, factor_schema
    )
    group_factors = branch_factors.repartition(n_tasks, *by).sortWithinPartitions(*by)
    return group_factors.mapInArrow(fit.solve, summary_schema)
