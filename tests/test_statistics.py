"""Tests for quantiles, box plots, histograms, correlations and sketches."""

import math

import numpy as np
import pytest

from starmill.operators import boxplots, columns
from starmill.operators.histogram import histogram
from starmill.operators.selection import quantile_ranks, select_ranks
from starmill.plans import explore
from starmill.plans.common_sql import VALID_RATINGS
from tests.support import assert_rows, create_df, to_sorted_rows, run_sql

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("guess", [None, (0.0, 1.0), (50.0, 51.0)])
def test_select_ranks_is_exact_for_any_initial_range(spark, guess):
    rng = np.random.default_rng(0)
    series = {
        "even": rng.random(12_000),
        "clustered": np.append(
            1 + rng.random(9000) * 1e-9, [-1.7e308, 1.7e308, 0.0, 5e-324]
        ),
        "mostly equal": np.append(np.full(6000, 3.5), rng.normal(size=3000)),
        "single": np.array([2.0]),
    }
    counts = {name: rng.integers(1, 4, len(values)) for name, values in series.items()}
    rows = [
        (name, *pair) for name in series for pair in zip(series[name], counts[name])
    ]
    values_df = create_df(spark, rows, "series string, value double, n bigint")
    selections = select_ranks(values_df, quantile_ranks(PROBABILITIES), guess)
    for name, selection in selections.items():
        sorted_values = np.sort(np.repeat(series[name], counts[name]))
        for rank, run in selection.at.items():
            assert run.low == run.high == sorted_values[rank - 1]
            assert run.before == np.sum(sorted_values < run.low)
            assert run.size == np.sum(sorted_values == run.low)
        assert selection.quantile(0.25) == pytest.approx(
            np.quantile(sorted_values, 0.25), rel=1e-14
        )
    assert selections.keys() == series.keys()


def _reference_boxplot_stats(values):
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    return (
        len(values),
        q1,
        median,
        q3,
        inliers.min(),
        inliers.max(),
        len(values) - len(inliers),
    )


@pytest.mark.parametrize("values_per_task", [boxplots.MAX_VALUES_PER_TASK, 10])
def test_boxplots_are_independent_of_task_size(
    spark, many_tasks, monkeypatch, values_per_task
):
    monkeypatch.setattr(boxplots, "MAX_VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(1)
    groups = {
        None: np.round(rng.standard_t(2, 3000), 2),
        "few": np.array([0.5, 3, 3.5, 4, 4.5]),
        "on the fence": np.array([1.5, 3, 3.5, 4, 5.5]),
        "one": np.array([2.0]),
    }
    rows = [
        (title, *pair)
        for title, values in groups.items()
        for pair in zip(*np.unique(values, return_counts=True))
    ]
    counts_df = create_df(spark, rows, "title string, rating double, n bigint")
    expected = [
        (title, *_reference_boxplot_stats(values)) for title, values in groups.items()
    ]
    assert_rows(boxplots.boxplots(counts_df, ["title"], "rating"), expected)


def test_histogram_is_right_closed_and_includes_empty_bins(spark):
    values_df = create_df(spark, zip([0.0, 0.5, 1.0, 2.0, None]), "x double")
    assert_rows(histogram(values_df, "x", 3), [(0, 0.0, 2), (1, 1.0, 1), (2, 2.0, 1)])
    endpoints_df = create_df(spark, zip([-1.0, 1.0]), "x double")
    assert_rows(
        histogram(endpoints_df, "x", 3), [(-1, -1.0, 1), (0, 0.0, 0), (1, 1.0, 1)]
    )


def test_histogram_is_empty_for_too_few_or_constant_values(spark):
    assert histogram(spark.range(99), "id", min_values=100).isEmpty()
    assert histogram(spark.range(100), "id", min_values=100).count() == 30
    assert histogram(
        create_df(spark, zip([3.7, 3.7 * 3 / 3]), "x double"), "x"
    ).isEmpty()
    assert histogram(create_df(spark, zip([0.0, 1e-10]), "x double"), "x").count() == 30


def test_summary_interpolates_and_skips_empty_tables(spark):
    schema = "x double, label string"
    tables = {
        "full": create_df(
            spark, [(x, "a") for x in (1.0, 2.0, 3.0, 4.0, None, math.nan)], schema
        ),
        "empty": create_df(spark, [], schema),
    }
    expected = [("full", "x", 4, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0)]
    assert_rows(columns.summarize(tables, "side"), expected)


def test_correlation_matrix_handles_large_ids_constants_and_nulls(spark):
    rows = [(2**62 + k, -2.0 * k, 3.7, k or None, "text") for k in range(10)]
    df = create_df(
        spark, rows, "id bigint, falling double, constant double, gappy int, t string"
    )
    matrix_df = columns.correlation_matrix(df)
    assert matrix_df.count() == 16
    assert_rows(
        matrix_df.dropna(),
        [
            (a, b, 1.0 if a == b else -1.0)
            for a in ("id", "falling")
            for b in ("id", "falling")
        ],
    )


def test_correlation_classes_include_both_endpoints(spark):
    rows = [(k, k, -k) for k in range(5)]
    matrix_df = columns.correlation_matrix(
        create_df(spark, rows, "a int, b int, c int")
    )
    expected = [("a", "b", 1.0, 6), ("a", "c", -1.0, 1), ("b", "c", -1.0, 1)]
    assert_rows(columns.correlation_classes(matrix_df, ["a", "b", "c"]), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_ratings = run_sql(data_dir, f"WITH {VALID_RATINGS} SELECT * FROM used")
    summary = explore.approx_summary_quartiles(spark, data_dir).collect()
    assert [row.column_name for row in summary] == valid_ratings.column_names
    for row in summary:
        values = valid_ratings[row.column_name].to_numpy().astype(float)
        expected = (
            len(values),
            values.min(),
            pytest.approx(values.mean()),
            values.max(),
        )
        assert (row.n, row.min_value, row.mean_value, row.max_value) == expected
        for name, p in boxplots.QUARTILES.items():
            assert row[name] in values
            assert np.sum(values < row[name]) <= (p + 0.001) * row.n + 1
            assert np.sum(values <= row[name]) >= (p - 0.001) * row.n - 1


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir"])
def test_approx_distinct_raters_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        data_dir,
        "SELECT genres, count(*), count(DISTINCT user_id)"
        " FROM ratings LEFT JOIN movies USING (item_id) GROUP BY genres",
    )
    approx_df = explore.approx_raters_by_genres(spark, data_dir)
    for approx_row, exact_row in zip(
        to_sorted_rows(approx_df), to_sorted_rows(exact_counts), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert abs(approx_row[2] - exact_row[2]) <= max(2, 0.05 * exact_row[2])
