"""Save and load versioned effect models."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.models.effects import EFFECT_NAMES, EffectModel
from starmill.session import run_concurrently
from starmill.sources.tables import create_small_table
from starmill.storage import folders
from starmill.storage.outputs import OutputFolder

_VERSION_PATTERN = re.compile(r"v(\d{6})")
_MEAN_SCHEMA = "mean double, n bigint, penalty double, keys array<string>"
_KEY_TYPES = {
    "item_id": "bigint",
    "user_id": "bigint",
    "genres": "string",
    "week": "bigint",
}


def _effect_schema(key: str) -> str:
    return f"{key} {_KEY_TYPES[key]}, n bigint, residual_sum double, {EFFECT_NAMES[key]} double"


def model_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the fully written model versions under ``path``, oldest first."""
    matches = map(_VERSION_PATTERN.fullmatch, folders.list_names(spark, path))
    return [int(match[1]) for match in matches if match]


def save_model(spark: SparkSession, model: EffectModel, path: str) -> int:
    """Save ``model`` as the next version under ``path`` and return the version number.

    A version is published only after all its tables are written. Earlier versions are never
    modified, so an interrupted run leaves the previous model in use.
    """
    version = max(model_versions(spark, path), default=0) + 1
    mean_data = {
        "mean": [model.mean],
        "n": [model.n],
        "penalty": [model.penalty],
        "keys": [list(model.effects)],
    }
    tables = {"mean": create_small_table(spark, mean_data, _MEAN_SCHEMA)}
    for key, effect_df in model.effects.items():
        tables[key] = effect_df.withColumn(key, effect_df[key].cast(_KEY_TYPES[key]))
    with folders.publishing(spark, f"{path}/v{version:06d}") as staging:
        writes = {
            name: partial(tables[name].write.parquet, f"{staging}/{name}")
            for name in tables
        }
        run_concurrently(spark, writes)
    return version


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> EffectModel:
    """Load a model version from ``path``, defaulting to the latest."""
    versions = model_versions(spark, path)
    version = max(versions, default=None) if version is None else version
    if version not in versions:
        raise FileNotFoundError(
            f"{path} has no such model; its versions are {versions}"
        )
    folder = f"{path}/v{version:06d}"
    mean, n, penalty, keys = (
        spark.read.schema(_MEAN_SCHEMA).parquet(f"{folder}/mean").first()
    )
    tables = [
        spark.read.schema(_effect_schema(key)).parquet(f"{folder}/{key}")
        for key in keys
    ]
    return EffectModel(mean, n, penalty, dict(zip(keys, tables)))


def annotate_model(path: str, version: int, name: str, df: DataFrame) -> DataFrame:
    """Store a metadata table, such as scores, with a model version and return the stored rows."""
    return OutputFolder(df.sparkSession, f"{path}/v{version:06d}").table(
        name, lambda: df
    )


def load_or_fit(
    spark: SparkSession, path: str, fit: Callable[[], EffectModel]
) -> EffectModel:
    """Load the latest model from ``path``, first saving the result of ``fit()`` if none exists."""
    if not model_versions(spark, path):
        save_model(spark, fit(), path)
    return load_model(spark, path)
