"""Every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.cli import jobs
from tests.support import NO_BROADCASTS, assert_matches_sql, settings


def _get_reference_sql(job):
    module = f"{job.__module__}_sql"
    if (
        importlib.util.find_spec(module)
        and "data_dir" in inspect.signature(job).parameters
    ):
        return getattr(importlib.import_module(module), job.__name__.upper(), None)
    return None


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if _get_reference_sql(job)}


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, request):
    """Return a future per selected job. Checks run concurrently, as each mostly waits on Spark."""

    def compare(job):
        assert_matches_sql(job(spark, odd_dir), odd_dir, _get_reference_sql(job))

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with settings(spark, NO_BROADCASTS), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, JOBS_WITH_SQL[name]) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "active_user_mean_histogram",
        "genre_mean_intervals",
        "model_leaderboard",
        "recommend_top_items",
        "rejected_rating_lines",
        "top_title_boxplots",
        "train_validation_split",
    ],
)
def test_matches_sql_on_100k_ratings(spark, larger_dir, name):
    job = JOBS_WITH_SQL[name]
    result = job(spark, larger_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, larger_dir, _get_reference_sql(job))


def test_jobs_can_reuse_saved_split(spark, odd_dir, tmp_path):
    JOBS_WITH_SQL["train_validation_split"](spark, odd_dir, str(tmp_path))
    for name in ("model_leaderboard", "largest_residuals", "holdout_user_densities"):
        job = JOBS_WITH_SQL[name]
        assert_matches_sql(
            job(spark, odd_dir, split_dir=str(tmp_path)),
            odd_dir,
            _get_reference_sql(job),
        )


def test_rejects_split_from_different_dataset(spark, odd_dir, sample_dir, tmp_path):
    JOBS_WITH_SQL["train_validation_split"](spark, odd_dir, str(tmp_path))
    with pytest.raises(ValueError, match="not a split of"):
        JOBS_WITH_SQL["mean_baseline_rmse"](spark, sample_dir, split_dir=str(tmp_path))
