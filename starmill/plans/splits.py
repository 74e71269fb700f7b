"""Jobs that split the ratings into train and validation sets."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.analyses.catalogue import join_catalogue
from starmill.analyses.inspection import summarise_columns, get_first_ratings
from starmill.models.effects import ITEM_KEYS, film_sums, fit_effects
from starmill.operators import user_buckets
from starmill.operators.blocks import BLOCK, block_count, choose_block_count, in_blocks
from starmill.operators.columns import summarize
from starmill.operators.core import MIN_SUPPORT, dense_core
from starmill.operators.joins import lookup
from starmill.operators.split import (
    HOLDOUT_SHARE,
    SEED,
    Split,
    flag_cold_start,
    split_ratings,
    stable_holdout,
    stratified_holdout,
)
from starmill.operators.stacking import union_with_label
from starmill.session import is_moderate, shuffle_partitions, run_concurrently
from starmill.sources.tables import (
    RATING_COLUMNS,
    read_catalogue,
    read_usable_ratings,
    table_path,
    table_paths,
)
from starmill.storage.outputs import OutputFolder, was_built_from
from starmill.storage.scratch import materialize

_SIDES = ("train", "validation")


def read_split(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    in_buckets: bool = False,
) -> Split:
    """Load the split from ``split_dir``, or compute the default split if it is not given.

    Raises ``ValueError`` if the stored split was not built from the current ratings in
    ``data_dir``. Jobs that fit effects on the full train set should set ``in_buckets``, which
    preserves a bucketed split's layout and per-film sums. Other splits are read as usual.
    """
    if split_dir is None:
        return split_ratings(read_usable_ratings(spark, data_dir))
    if not was_built_from(spark, split_dir, table_path(data_dir, "ratings")):
        raise ValueError(
            f"{split_dir} is not a split of the current ratings of {data_dir}"
        )
    # Reusing the stored genres avoids a join, but is only valid if the catalogue is unchanged.
    catalogue_unchanged = was_built_from(
        spark, split_dir, table_path(data_dir, "movies")
    )
    drop_columns = ["title"] if catalogue_unchanged else ["title", "genres"]
    read = (
        partial(user_buckets.read_ratings, spark) if in_buckets else spark.read.parquet
    )
    if not in_buckets:
        drop_columns += [user_buckets.PART, "item_n", "item_sum"]
    return Split(*(read(f"{split_dir}/{name}").drop(*drop_columns) for name in _SIDES))


def read_chart_ratings(
    spark: SparkSession, data_dir: str, split_dir: str | None
) -> DataFrame:
    """Read all usable ratings, or only the train set if ``split_dir`` is given."""
    if split_dir is None:
        return read_usable_ratings(spark, data_dir)
    return read_split(spark, data_dir, split_dir).train.select(*RATING_COLUMNS)


def get_split_input_paths(data_dir: str, split_dir: str | None) -> list[str]:
    """Return the input paths of a result derived from ``read_split`` and the catalogue."""
    split_paths = [] if split_dir is None else [f"{split_dir}/validation"]
    return [*table_paths(data_dir, "ratings", "movies"), *split_paths]


def write_split(
    ratings: DataFrame,
    output: OutputFolder,
    catalogue: DataFrame | None = None,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Split:
    """Write the ``train`` and ``validation`` tables, check coverage, and return the stored split.

    If ``catalogue`` is given, rows are enriched with titles and genres before writing.
    """

    def enrich(df: DataFrame) -> DataFrame:
        return df if catalogue is None else join_catalogue(df, catalogue)

    table_builders = {
        "train": lambda split: enrich(split.train),
        "validation": lambda split: enrich(split.validation),
    }
    stored_split = Split(
        **output.tables_from(
            lambda: split_ratings(ratings, share, seed), table_builders
        )
    )
    stored_split.check_coverage()
    return stored_split


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified train/validation split with no cold-start users or films in validation."""
    input_paths = table_paths(data_dir, "ratings", "movies")
    output = OutputFolder.open(
        spark, output_dir, input_paths, {"share": share, "seed": seed}
    )
    ratings = read_usable_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    split = write_split(ratings, output, catalogue, share, seed)
    combined = union_with_label(
        {"train": split.train, "validation": split.validation}, "split"
    )
    return combined.select(*RATING_COLUMNS, "title", "genres", "split")


def write_bucketed_split(
    split: Split, catalogue: DataFrame, output: OutputFolder, n_buckets: int
) -> None:
    """Write train and validation with the same user bucketing, adding genres and per-film sums."""
    layout = user_buckets.UserLayout.measure(
        split.train.union(split.validation), n_buckets
    )
    item_model = fit_effects(split.train, ITEM_KEYS)
    lookup_tables = {
        "item_id": [catalogue.select("item_id", "genres"), film_sums(item_model)]
    }
    use_buckets_as_blocks = n_buckets >= choose_block_count(output.spark, item_model.n)

    def write_table(name: str, path: str) -> None:
        ratings = getattr(split, name)
        if use_buckets_as_blocks and not is_moderate(ratings):
            layout.write_with(ratings, path, lookup_tables["item_id"])
            return
        with in_blocks(ratings) as df:
            enriched = lookup(df, lookup_tables, counts=item_model.effects).drop(BLOCK)
            layout.write(
                enriched, path, ["genres", "item_id"] if block_count(df) else []
            )

    writes = {
        name: partial(output.folder, name, partial(write_table, name))
        for name in _SIDES
    }
    run_concurrently(output.spark, writes)


def bucketed_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write train and validation bucketed by user, so that later fits never shuffle the ratings.

    Each row includes its genres, and its film's train count ``item_n`` and residual sum
    ``item_sum``. Hot user keys are spread across buckets. ``n_buckets`` defaults to the number of
    shuffle partitions. The output directory can be passed to any job as ``split_dir``.
    """
    n_buckets = shuffle_partitions(spark) if n_buckets is None else n_buckets
    settings = {"share": share, "seed": seed, "n_buckets": n_buckets}
    input_paths = table_paths(data_dir, "ratings", "movies")
    output = OutputFolder.open(spark, output_dir, input_paths, settings)
    if not all(map(output.has, _SIDES)):
        split = split_ratings(read_usable_ratings(spark, data_dir), share, seed)
        write_bucketed_split(split, read_catalogue(spark, data_dir), output, n_buckets)
    combined = union_with_label(
        {name: spark.read.parquet(output.location(name)) for name in _SIDES}, "split"
    )
    return combined.select(*RATING_COLUMNS, "genres", "item_n", "item_sum", "split")


def dense_core_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_items: int = MIN_SUPPORT,
    min_users: int = MIN_SUPPORT,
) -> DataFrame:
    """Write a training table with low-support films and users removed by k-core filtering.

    The result is the largest subset of the ratings in which every user has at least ``min_items``
    distinct films and every film at least ``min_users`` distinct users. Each row has both counts.
    """
    settings = {"min_items": min_items, "min_users": min_users}
    output = OutputFolder.open(
        spark, output_dir, table_paths(data_dir, "ratings"), settings
    )

    def build_core() -> DataFrame:
        ratings = exit_stack.enter_context(
            in_blocks(read_usable_ratings(spark, data_dir))
        )
        return dense_core(ratings, min_items, min_users)

    with ExitStack() as exit_stack:
        return output.table("core", build_core)


def stratified_holdout_split(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Flag a reproducible holdout set with an exact row count per rating stratum."""
    return stratified_holdout(read_usable_ratings(spark, data_dir), share, seed)


def stable_holdout_split(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Flag a holdout set in which existing rows keep their assignment as new ratings arrive."""
    return stable_holdout(read_usable_ratings(spark, data_dir), share, seed)


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout ratings that cannot be scored because their user or film is not in train."""
    flagged = flag_cold_start(stratified_holdout(read_usable_ratings(spark, data_dir)))
    cold_start_ratings = materialize(
        flagged.filter("new_user OR new_item"), "cold-start"
    )
    enriched = join_catalogue(cold_start_ratings, read_catalogue(spark, data_dir))
    return enriched.select(*RATING_COLUMNS, "title", "genres", "new_user", "new_item")


def split_summary_comparison(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compare train and validation by the exact summary statistics of each numeric column."""
    split = read_split(spark, data_dir, split_dir)
    return summarize({"train": split.train, "validation": split.validation}, "split")


def describe_splits(split: Split, catalogue: DataFrame) -> DataFrame:
    """Profile the columns of the train and validation sets, labelled by a ``split`` column."""
    datasets = {"train": split.train, "validation": split.validation}
    return union_with_label(
        {name: summarise_columns(df, catalogue) for name, df in datasets.items()},
        "split",
    )


def split_tables_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Report the row, null and distinct counts for each column of train and validation.

    The first six train rows are written to ``train_head``.
    """
    output = OutputFolder.open(
        spark, output_dir, get_split_input_paths(data_dir, split_dir)
    )
    split = read_split(spark, data_dir, split_dir)
    catalogue = read_catalogue(spark, data_dir)
    output.table("train_head", lambda: get_first_ratings(split.train, catalogue))
    return describe_splits(split, catalogue)
