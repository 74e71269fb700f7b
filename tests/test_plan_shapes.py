"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from starmill.cli import jobs
from tests.support import final_plan, measuring, settings


def _get_rating_scan_columns(plan):
    """Return the columns read by each ratings scan in a plan."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [
        re.sub(r"#\d+L?", "", scan)
        for scan in scans
        if not re.search("title|genres", scan)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_titles", "item_id"),
        ("approx_frequent_titles", "item_id"),
        ("distinct_genres", "item_id"),
        ("approx_raters_by_genres", "user_id,item_id"),
        ("item_effects", "item_id,rating,ts"),
        ("user_mean_histogram", "user_id,rating,ts"),
        ("weekly_polynomial_fit", "rating,ts"),
    ],
)
def test_jobs_prune_unused_columns(spark, sample_dir, name, columns):
    assert _get_rating_scan_columns(final_plan(jobs()[name](spark, sample_dir))) == [
        columns
    ]


@pytest.mark.parametrize(
    "name",
    [
        "best_items_per_genres",
        "best_worst_items",
        "genre_mean_histogram",
        "item_effect_histogram",
        "rating_means_by_period",
        "table_profile",
        "top_titles",
        "yearly_trends_by_title",
    ],
)
def test_one_scan_and_no_forced_broadcast(spark, sample_dir, no_broadcasts, name):
    plan = final_plan(jobs()[name](spark, sample_dir))
    assert len(_get_rating_scan_columns(plan)) == 1
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)


def test_title_filter_is_applied_before_aggregation(spark, larger_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = final_plan(jobs()["title_yearly_trend"](spark, larger_dir))
    # Plans list operators in reverse execution order.
    semi_join = re.search(r"BroadcastHashJoin.*LeftSemi", plan)
    assert plan.rindex("HashAggregate") < semi_join.start()


def test_segment_too_large_to_broadcast_is_joined_after_per_film_aggregation(
    spark, sample_dir, no_broadcasts
):
    plan = final_plan(jobs()["genre_yearly_trend"](spark, sample_dir))
    assert plan.index("LeftSemi") < plan.rindex("HashAggregate")


@pytest.mark.parametrize(
    ("name", "broadcast_limit", "figure", "most"),
    [
        ("train_validation_split", "10m", "read", 800_000),
        ("model_leaderboard", "2k", "shuffled", 600_000),
        ("top_title_boxplots", "10m", "jobs", 16),
    ],
)
def test_job_metrics_stay_within_limits_on_100k_ratings(
    spark, larger_dir, tmp_path, name, broadcast_limit, figure, most
):
    conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with settings(spark, conf), measuring(spark, tmp_path / "log") as metrics:
        jobs()[name](spark, larger_dir).toArrow()
    assert 0 < metrics[figure] <= most
