"""Tests for scratch tables, output folders, batch logs and upsert tables."""

import os
from types import SimpleNamespace

import pytest

from starmill.storage import batches, folders, scratch
from starmill.storage.batches import BatchLog, PartialAggregateLog, UpsertTable
from starmill.storage.outputs import OutputFolder
from tests.support import assert_rows, create_df

SCHEMA = "title string, n bigint"


def _session_without_checkpoints(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(5), "numbers")
    assert_rows(materialized_df, zip(range(5)))
    assert all(
        scratch.shared_folder(spark) in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    assert scratch.shared_folder(_session_without_checkpoints("local[4]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(_session_without_checkpoints(master))


def test_committed_table_is_not_rebuilt(spark, tmp_path):
    OutputFolder.open(spark, str(tmp_path)).table("numbers", lambda: spark.range(3))
    reloaded_df = OutputFolder.open(spark, str(tmp_path)).table("numbers", pytest.fail)
    assert_rows(reloaded_df, zip(range(3)))


def test_orphaned_staging_dir_is_ignored_and_preserved(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "numbers.draft-0123"))
    stored_df = OutputFolder.open(spark, str(tmp_path)).table(
        "numbers", lambda: spark.range(3)
    )
    assert_rows(stored_df, zip(range(3)))
    assert (tmp_path / "numbers.draft-0123").exists()


def test_publishing_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        with folders.publishing(spark, str(tmp_path / "taken")) as staging_dir:
            spark.range(1).write.parquet(staging_dir)
    assert [path.name for path in tmp_path.rglob("*")] == ["taken"]


def test_output_folder_rejects_changed_inputs_or_settings(spark, tmp_path):
    source = tmp_path / "input.txt"
    output = str(tmp_path / "out")
    source.write_text("one")
    for _ in range(2):
        OutputFolder.open(spark, output, [str(source)], {"seed": 1})
    with pytest.raises(ValueError, match="other inputs or settings"):
        OutputFolder.open(spark, output, [str(source)], {"seed": 2})
    source.write_text("one more")
    with pytest.raises(ValueError, match="other inputs or settings"):
        OutputFolder.open(spark, output, [str(source)], {"seed": 1})


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    for name, n in [("b", 1), ("a", 2), ("b", 3)]:
        log.append(name, create_df(spark, [(name, n)], SCHEMA))
    assert_rows(log.read(), [("b", 1), ("a", 2)])
    assert_rows(log.read_newest(), [("a", 2)])
    with pytest.raises(ValueError, match="batch name"):
        log.append("../elsewhere", log.read())


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["title"])
    expected = {}
    for step, titles in enumerate(
        [["a", "b", None], ["a"], ["a", "c"], [None], [], ["b"]]
    ):
        changes = dict.fromkeys(titles, step)
        table.upsert(f"step-{step}", create_df(spark, changes.items(), SCHEMA))
        table.upsert("step-0", create_df(spark, [("a", -1)], SCHEMA))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert not any("step-2" in path for path in table.read().inputFiles())


def test_upsert_table_add_is_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["title"])
    table.add("first", create_df(spark, [("a", 1), ("a", 2), (None, 4)], SCHEMA))
    for _ in range(2):
        table.add("second", create_df(spark, [(None, 10), ("b", 5)], SCHEMA))
    assert_rows(table.read(), [("a", 3), (None, 14), ("b", 5)])


def test_output_folder_rejects_modified_input_of_same_size(spark, tmp_path):
    source = tmp_path / "in" / "ratings.dat"
    output = str(tmp_path / "out")
    source.parent.mkdir()
    source.write_text("1::1::3::10")
    os.utime(source, (0, 0))
    OutputFolder.open(spark, output, [str(source.parent)])
    source.write_text("1::1::5::10")
    with pytest.raises(ValueError, match="other inputs or settings"):
        OutputFolder.open(spark, output, [str(source.parent)])


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = scratch.materialize(source_df, "numbers")
    scratch.release(source_df, materialized_df, materialized_df)
    assert not any(folders.exists(spark, path) for path in materialized_df.inputFiles())
    assert source_df.count() == 3


def test_batch_log_append_does_not_list_all_batches(spark, tmp_path, monkeypatch):
    for batch_id in range(1000):
        (tmp_path / f"{batch_id:09d}").mkdir()
        (tmp_path / f"{batch_id:09d}" / f"_batch-old-{batch_id}").touch()
    accessed = []
    exists = folders.exists
    list_names = folders.list_names
    monkeypatch.setattr(
        folders, "exists", lambda *args: accessed.append(args) or exists(*args)
    )
    monkeypatch.setattr(
        folders,
        "list_names",
        lambda *args: accessed.extend(list_names(*args)) or list_names(*args),
    )
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append("new", create_df(spark, [("a", 1)], SCHEMA))
    assert len(accessed) < 40
    assert len(log) == 1001 and "old-999" in log and "new" in log


def test_partial_aggregate_log_compaction_preserves_totals(
    spark, tmp_path, monkeypatch
):
    def sum_by_title(df):
        return df.groupBy("title").sum("n").toDF("title", "n")

    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 2)
    log = PartialAggregateLog(spark, str(tmp_path), SCHEMA, sum_by_title)
    for step in range(5):
        for name in ("step-0", f"step-{step}"):
            log.append(name, create_df(spark, [("a", 2**step)], SCHEMA))
        log.compact()
        assert_rows(log.folded(), [("a", 2 ** (step + 1) - 1)])
    assert len({path.rpartition("/")[0] for path in log.folded().inputFiles()}) == 2
