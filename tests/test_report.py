"""End-to-end tests for the report and the CLI."""

import datetime

import pytest

from starmill import cli
from starmill.models.evaluation import LEDGER_SCHEMA
from starmill.plans import (
    effects_sql,
    evaluation_sql,
    explore_sql,
    probability,
    splits_sql,
    trends,
    tuning_sql,
)
from starmill.plans.common_sql import SPLIT
from starmill.plans.report import analysis_report_tables
from starmill.sources.tsv import read_tsv
from tests import odd_data
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
    stopping_at,
    write_tables,
)

AFTER = datetime.date(1997, 9, 1)
BAYES_OPTIONS = {"event_rating": 2.0, "event_user": 4, "other_user": 5}


def test_report_resumes_and_matches_standalone_jobs(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_report():
        return analysis_report_tables(
            spark, odd_dir, str(tmp_path), after=AFTER, **BAYES_OPTIONS
        )

    with stopping_at(monkeypatch, "/weekly_means"), pytest.raises(SimulatedCrash):
        run_report()
    mtimes_before = get_file_mtimes(tmp_path)
    table_sizes = dict(run_report().collect())

    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    output_dirs = {path.name for path in tmp_path.iterdir() if path.is_dir()}
    assert output_dirs == {*table_sizes, "contents", "model"}
    assert all(table_sizes.values())

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    statements = {
        "top_titles": explore_sql.TOP_TITLES,
        "top_title_boxplots": explore_sql.TOP_TITLE_BOXPLOTS,
        "top_title_outliers": explore_sql.TOP_TITLE_OUTLIERS,
        "first_title_boxplots": explore_sql.FIRST_TITLE_BOXPLOTS,
        "top_genres": explore_sql.TOP_GENRES,
        "rated_titles": explore_sql.RATED_ITEM_TITLES,
        "table_profile": explore_sql.TABLE_PROFILE,
        "quality_report": explore_sql.RATINGS_QUALITY_REPORT,
        "head_tail_ratings": explore_sql.HEAD_TAIL_RATINGS,
        "head_tail_movies": explore_sql.HEAD_TAIL_MOVIES,
        "item_user_lambda_sweep": tuning_sql.ITEM_USER_LAMBDA_SWEEP,
        "split_overview": splits_sql.SPLIT_TABLES_OVERVIEW,
        "split_summary": splits_sql.SPLIT_SUMMARY_COMPARISON,
        "mean_baseline": evaluation_sql.MEAN_BASELINE_RMSE,
        "largest_residuals": evaluation_sql.LARGEST_RESIDUALS,
        "item_lambda_sweep": tuning_sql.ITEM_LAMBDA_SWEEP,
    }
    for name, statement in statements.items():
        assert_matches_sql(read_output(name), odd_dir, statement)
    ledger = read_tsv(spark, str(tmp_path / "rmse_ledger"), LEDGER_SCHEMA)
    assert_matches_sql(ledger, odd_dir, evaluation_sql.MODEL_LEADERBOARD)
    for name in ("posterior_curve", "posterior_f_test"):
        assert_rows(
            read_output(name),
            getattr(probability, name)(spark, odd_dir, **BAYES_OPTIONS),
            1e-6,
        )
    _assert_describes_train_only(spark, read_output, odd_dir, tmp_path)


def _assert_describes_train_only(spark, read_output, odd_dir, tmp_path):
    """Assert that the training-set tables match standalone jobs run on the training rows only."""

    def write_subset(subset):
        rows = run_sql(
            odd_dir, f"WITH {SPLIT} SELECT user_id, item_id, rating, ts FROM {subset}"
        )
        subset_dir = tmp_path / f"only-{subset}"
        return write_tables(
            subset_dir, ratings=to_sorted_rows(rows), movies=odd_data.movies()
        )

    train_dir = write_subset("train")
    unsampled_dir = write_subset("kept")
    for name in ("user_mean_histogram", "genre_mean_histogram", "daily_mean_histogram"):
        assert_matches_sql(
            read_output(name), train_dir, getattr(explore_sql, name.upper())
        )
    for name in (
        "item_effects",
        "week_effects",
        "item_effect_histogram",
        "best_worst_items",
    ):
        assert_matches_sql(
            read_output(name), train_dir, getattr(effects_sql, name.upper())
        )
    table_names = (
        "distinct_genres",
        "correlation_matrix",
        "user_rating_params",
        "rating_prevalence",
    )
    for name in table_names:
        assert_matches_sql(
            read_output(name), unsampled_dir, getattr(explore_sql, name.upper())
        )
    head_sql = "FROM ratings LEFT JOIN movies USING (item_id) ORDER BY 1, 2, ts, rating LIMIT 6"
    assert_matches_sql(read_output("train_head"), train_dir, head_sql)
    assert_rows(
        read_output("trend_equations"),
        trends.trend_equations(spark, train_dir, after=AFTER),
    )


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_dir = str(tmp_path / "top")
    cli.main(["top_genres", "--data-dir", odd_dir, "--k", "1", "--save", output_dir])
    assert_rows(
        spark.read.parquet(output_dir).select("genres", "place"), [("Drama", 1)]
    )
    assert "Drama" in capsys.readouterr().out


def test_cli_prints_help_for_every_job(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--archive-dir" in capsys.readouterr().out


def test_cli_parses_penalty_grid():
    args = ["item_lambda_sweep", "--data-dir", "data", "--penalties", "0,2.5"]
    assert cli.build_parser().parse_args(args).penalties == [0, 2.5]
