"""Test restartable outputs and scratch storage."""

from pathlib import Path

import pytest

from milepost.session import session_settings
from milepost.sources.folders import Folder
from milepost.sources.scratch import ScratchTable, create_scratch_path
from milepost.sources.stored import AppendTable, StateTable, VersionedTable
from tests.files import collect_sorted
from tests.metrics import task_metrics

SCHEMA = "id BIGINT"


def make_single_row_df(spark, row_id):
    return spark.range(row_id, row_id + 1, numPartitions=1)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_append_is_idempotent_and_skips_empty_batches(spark, tmp_path, file_format):
    table = AppendTable(spark, str(tmp_path), SCHEMA, file_format=file_format)
    assert collect_sorted(table.read()) == []
    table.append(spark.range(-7, 2, numPartitions=9).filter("id = 1"), batch=0)
    table.append(make_single_row_df(spark, 2), batch=0)
    table.append(spark.range(0), batch=1)
    assert collect_sorted(table.read()) == [(1,)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["batch=0"]


def test_partitioned_batch_is_published_without_rereading(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), f"{SCHEMA}, part INT", partition_by=["part"]
    )
    df = make_single_row_df(spark, 1).selectExpr("id", "NULL AS part")
    assert table.append(df.filter("id < 0")) is None
    with task_metrics(spark) as metrics:
        table.append(df)
    assert metrics["inputRecords"] == 1
    assert (table.numbers(), collect_sorted(table.read())) == ([0], [(1, None)])


def test_read_ignores_uncommitted_output_from_killed_run(spark, tmp_path):
    make_single_row_df(spark, 9).write.parquet(f"{tmp_path}/_draft-left-behind")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(make_single_row_df(spark, 1))
    assert collect_sorted(table.read()) == [(1,)]


def test_read_returns_latest_version_even_if_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.publish(make_single_row_df(spark, 1), version=9)
    table.publish(spark.range(0))
    assert table.numbers() == [9, 10]
    assert collect_sorted(table.read()) == []
    assert collect_sorted(table.read(before=10)) == [(1,)]


def test_state_table_prunes_only_versions_from_current_run(spark, tmp_path):
    StateTable(spark, str(tmp_path), SCHEMA).save(make_single_row_df(spark, 0), batch=0)
    state = StateTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(5):
        state.save(make_single_row_df(spark, batch_id), batch_id)
    assert Folder(spark, str(tmp_path)).numbered("version") == [0, 3, 4]
    assert collect_sorted(state.load(batch=4)) == [(3,)]


def test_discard_rejects_caller_supplied_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).create().discard()
    assert tmp_path.exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_path(spark, "test").startswith(root)
    assert create_scratch_path(spark, "test") != create_scratch_path(spark, "test")


def test_scratch_table_is_deleted_on_context_exit(spark):
    with ScratchTable(make_single_row_df(spark, 1), "test") as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists() and collect_sorted(df) == [(1,)]
    assert not data_file.exists()


def test_session_settings_are_restored_after_failure(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(set_key)
    with pytest.raises(KeyError), session_settings(
        spark, {set_key: "77", unset_key: "1"}
    ):
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
