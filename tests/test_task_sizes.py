"""Test that task count scales with the input while task size stays bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.operators import shuffles
from milepost.plans.archive import compaction, corrections
from milepost.plans.histories import history_by_second
from milepost.plans.safety.wrong_way import find_wrong_way_runs
from milepost.session import session_settings
from milepost.sources.stored import AppendTable, PartitionedTable
from milepost.sources.tables import SCHEMAS, table_path
from milepost.streaming import live_map, sessions, settings
from milepost.streaming.job import StreamJob, StreamRun
from tests.files import (
    make_arrow_table,
    add_text_file,
    add_parquet_file,
    make_df,
    make_report,
    collect_sorted,
)
from tests.test_query_plans import count_nodes, get_query_plan

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def backlog_dir(spark, tmp_path, monkeypatch):
    """Write 20,000 reports for one vehicle and make streams fail on input splits over 32 kB."""
    table = make_arrow_table(
        (make_report(seq, seq) for seq in range(20_000)), SCHEMAS["position_reports"]
    )
    pq.write_table(table, table_path(tmp_path, "position_reports"), row_group_size=500)
    read_reports = StreamJob.read_reports
    size_check = F.assert_true(F.col("_metadata.file_block_length") <= 2**15).isNull()
    monkeypatch.setattr(settings, "_MAX_SPLIT_BYTES", 2**15)
    monkeypatch.setattr(
        StreamJob, "read_reports", lambda *a: read_reports(*a).filter(size_check)
    )
    return str(tmp_path)


def test_sessions_read_backlog_in_small_splits(spark, backlog_dir):
    original_split_size = spark.conf.get(SPLIT_SIZE)
    actual = sessions.stream_vehicle_sessions(spark, backlog_dir)
    assert collect_sorted(actual) == [(1, 0, 19_999, 20_000, 50, 50, False)]
    assert spark.conf.get(SPLIT_SIZE) == original_split_size


def test_latest_positions_read_backlog_in_small_splits(spark, backlog_dir):
    actual = live_map.stream_latest_positions(spark, backlog_dir)
    assert collect_sorted(actual) == [(1, 19_999, 19_999, 50, 0, 2, 0, 10, 52800, 0)]


@pytest.mark.parametrize(
    "size, is_lowered", [("4096", False), ("16m", False), ("1GB", True)]
)
def test_streams_never_increase_split_size(spark, size, is_lowered):
    with session_settings(spark, {SPLIT_SIZE: size}):
        assert bool(settings.get_read_settings(spark)) == is_lowered


@pytest.fixture
def archive(spark, monkeypatch):
    """Return 4,000 reports across four hours, each appearing twice, and set 500 rows per task."""
    monkeypatch.setattr(shuffles, "_ROWS_PER_TASK", 500)
    rows = [make_report(seq, 3 * seq, pos=9000 - seq) for seq in range(4000)]
    return make_df(spark, rows * 2, "position_reports")


def get_max_partition_size(df):
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


def spy_on_writes(monkeypatch, table_class, method):
    """Patch a write method and return a list that captures the DataFrame passed to each call."""
    written_dfs = []
    write = getattr(table_class, method)
    monkeypatch.setattr(
        table_class, method, lambda *a: written_dfs.append(a[1]) or write(*a)
    )
    return written_dfs


def test_merge_shuffles_once_per_write(spark, archive, tmp_path, monkeypatch):
    written_dfs = spy_on_writes(monkeypatch, AppendTable, "append")
    feed = add_text_file(
        tmp_path / "feed", ["0,1,50,0,2,0,10,9000", "1,1,50,0,2,0,10,9000"]
    )
    merged = compaction.run_merge(
        archive, str(feed), f"{tmp_path}/merged", f"{tmp_path}/bad"
    )
    assert collect_sorted(merged.groupBy("origin").count()) == [
        ("archive", 4000),
        ("lines", 1),
    ]
    assert [count_nodes(get_query_plan(df), "Exchange") for df in written_dfs[:2]] == [
        1,
        1,
    ]
    assert get_max_partition_size(written_dfs[0]) <= 500
    assert len(list(tmp_path.glob("merged/batch=0/*/*.parquet"))) < 16 + 4


def test_hot_key_is_pre_aggregated_before_final_merge(spark, archive):
    inputs = []
    skewed = archive.union(
        make_df(spark, [make_report(-1, 0)] * 5000, "position_reports")
    )
    merged = shuffles.merge_in_ranges(
        skewed, ["seq"], lambda df: inputs.append(df) or df.distinct()
    )
    assert merged.count() == 4001
    assert get_max_partition_size(inputs[-1]) <= 500


@pytest.mark.parametrize(
    ("crowd", "n_distinct"),
    [
        ([make_report(-1, 0)] * 5000, 1),
        ([make_report(-1, 0, vid=vid) for vid in range(5000)], 5000),
        ([make_report(-1, None, vid=vid) for vid in range(5000)], 5000),
    ],
    ids=["one report", "one second", "no time"],
)
def test_sampled_range_partitions_stay_small_under_skew(
    spark, archive, crowd, n_distinct
):
    def deduplicate(df, *_extra_keys):
        inputs.append(df)
        return df.distinct()

    inputs = []
    skewed = archive.union(make_df(spark, crowd, "position_reports"))
    sample = skewed.filter(shuffles.in_sample())
    merged = shuffles.merge_in_ranges(
        skewed, ["time", "vid", "seq"], deduplicate, sample
    )
    assert merged.columns == skewed.columns
    assert merged.count() == 4000 + n_distinct
    assert get_max_partition_size(inputs[-1]) <= 500


def test_unrepresentative_sample_does_not_change_results(archive):
    for sample in (archive.limit(0), archive.filter("seq < 100")):
        merged = shuffles.merge_in_ranges(
            archive, ["seq"], lambda df, *_: df.distinct(), sample
        )
        assert collect_sorted(merged) == collect_sorted(archive.distinct())


def test_corrections_shuffle_archive_once(spark, archive, tmp_path, monkeypatch):
    written_dfs = spy_on_writes(monkeypatch, PartitionedTable, "publish")
    log = [make_report(7, 0, correction_id=1, issued=0, kind="delete")]
    log = make_df(spark, log, "report_corrections")
    table = corrections.run_corrections(
        archive, log, str(tmp_path), rows_per_range=1000
    )
    assert collect_sorted(table.select("seq")) == [
        (seq,) for seq in range(4000) if seq != 7
    ]
    # One exchange shuffles the archive; the other shuffles only the corrections.
    assert count_nodes(get_query_plan(written_dfs[0]), "Exchange") == 2
    assert get_max_partition_size(written_dfs[0]) <= 500
    assert len(list(tmp_path.glob("version=0/*/*.parquet"))) < 17 + 8


def test_long_vehicle_history_is_processed_in_small_tasks(archive):
    assert get_max_partition_size(history_by_second(archive, "pos").steps()) < 800
    assert collect_sorted(find_wrong_way_runs(archive)) == [
        (1, 0, 11_997, 0, 0, 3999, 3999)
    ]


def test_compaction_groups_reports_in_small_tasks(archive):
    compacted = compaction.compact(archive)
    assert get_max_partition_size(compacted) <= 500
    assert collect_sorted(compacted.select("seq", "n_copies")) == [
        (seq, 2) for seq in range(4000)
    ]


@pytest.fixture
def positions_dir(spark, tmp_path, monkeypatch):
    """Upsert two batches of 6,000 vehicles, with id 0 as a hot key, at 500 rows per task."""
    monkeypatch.setattr(shuffles, "_ROWS_PER_TASK", 500)
    vids = [*range(6000), *[0] * 2000]
    for first_seq, time in ((0, 90), (len(vids), 30)):
        rows = (
            make_report(seq, time, vid=vid) for seq, vid in enumerate(vids, first_seq)
        )
        add_parquet_file(tmp_path / "feed", "position_reports", rows)
    run = StreamRun(f"{tmp_path}/checkpoint", "caught_up", max_files_per_trigger=1)
    live_map.run_position_stream(
        spark, f"{tmp_path}/feed", f"{tmp_path}/positions", run
    )
    return tmp_path / "positions"


@pytest.mark.parametrize("part", ["snapshots/version=0", "changes/batch=1"])
def test_many_vehicles_are_upserted_in_small_tasks(positions_dir, part):
    sizes = [
        pq.read_metadata(file).num_rows
        for file in (positions_dir / part).glob("*.parquet")
    ]
    assert sum(sizes) == 6000
    assert max(sizes) <= 500


def test_changed_positions_are_read_in_small_tasks(spark, positions_dir):
    positions = live_map.PositionTable(spark, str(positions_dir)).read()
    expected = [(0, 7999, 90, 30), *((vid, vid, 90, 30) for vid in range(1, 6000))]
    assert (
        collect_sorted(positions.select("vid", "seq", "time", "first_time")) == expected
    )
    assert get_max_partition_size(positions) <= 500


def test_small_upsert_after_large_upsert_writes_one_file(spark, archive, tmp_path):
    table = live_map.PositionTable(spark, str(tmp_path))
    table.upsert(archive, 0)
    small_batch = [make_report(4000 + vid, 0, vid=vid) for vid in range(50)]
    table.upsert(make_df(spark, small_batch, "position_reports"), 1)
    assert len(list(tmp_path.glob("changes/batch=1/*.parquet"))) == 1
