"""Tests that jobs which inspect their input while building the query plan handle empty tables."""

import pytest

from starmill.cli import jobs
from starmill.sources.tables import SCHEMAS
from tests.support import write_tables


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("archives_to_rmse_ledger", 6),
        ("converged_item_user_effects", 0),
        ("correlation_classes", 6),
        ("cross_validated_lambda", 41),
        ("current_genre_ratings", 0),
        ("dense_core_ratings", 0),
        ("evaluate_recommendations", 0),
        ("four_effect_penalty_errors", 3),
        ("genre_ratings", 0),
        ("merge_column_profile", 0),
        ("merge_item_stats", 0),
        ("one_star_probability", 0),
        ("posterior_fit_summary", 0),
        ("rating_fits_by_genres", 0),
        ("recommend_from_similar_items", 0),
        ("retrain_and_promote_model", 0),
        ("separate_lambda_search", 1),
        ("similar_items", 0),
        ("split_tables_overview", 12),
        ("split_summary_comparison", 0),
        ("stream_top_titles", 0),
        ("title_trend_bands", 0),
        ("title_yearly_trend", 0),
    ],
)
def test_job_handles_empty_tables(spark, tmp_path, name, rows):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))
    assert len(jobs()[name](spark, data_dir).collect()) == rows
