"""Tests shared by all corpus jobs: empty input, query plans, data skew and the CLI."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from starmill import cli
from starmill.llm import jobs
from starmill.llm.jaccard import near_duplicate_groups
from starmill.llm.quality import QualityModel
from starmill.llm.suffix_dedup import find_repeats
from tests.support import final_plan, largest_partition_share

JOBS = cli.jobs([jobs])


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        empty_df = spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert not JOBS[name](spark, empty_dir).collect()


@pytest.mark.parametrize(
    "name",
    ["licence_scan", "word_piece_counts", "quality_grades", "byte_bpe_round_trip"],
)
def test_map_only_jobs_prune_columns_and_do_not_shuffle(spark, sample_dir, name):
    plan = final_plan(JOBS[name](spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("Exchange|BatchEvalPython", plan)


@pytest.mark.parametrize("operator", [find_repeats, near_duplicate_groups])
def test_many_empty_texts_do_not_skew_partitions(spark, many_tasks, operator):
    text_expr = "IF(id % 2 = 0, hex(id), '') AS text"
    docs_df = spark.range(0, 4000, 1, 16).selectExpr("id AS doc_id", text_expr)
    assert largest_partition_share(operator(docs_df)) < 0.4


def test_executor_classes_unpickle_without_package_installed(codec, tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command,
        input=cloudpickle.dumps((codec, QualityModel)),
        cwd=tmp_path,
        check=True,
    )


def test_cli_runs_job_and_prints_result(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["licence_scan", "--data-dir", sample_dir, "--show", "3"], [jobs])
    assert "licence_category" in capsys.readouterr().out
