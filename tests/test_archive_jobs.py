"""Tests for idempotency, crash recovery and incremental loading in the archive jobs."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from milepost.catalog import get_reference_sql
from milepost.plans.archive import compaction, corrections, incremental
from milepost.plans.archive.export import export_lines
from milepost.plans.archive.ingest import run_ingest, run_strict_load, typed_table
from milepost.plans.archive.rejects import write_rejects
from milepost.session import session_settings
from milepost.sources.folders import Folder
from milepost.sources.lines import read_lines
from milepost.sources.stored import VersionedTable
from milepost.sources.tables import read_complete_reports, read_table, table_path
from tests.compare import assert_matches_sql
from tests.faults import crash_before_publishing, unreadable
from tests.files import (
    add_text_file,
    add_parquet_file,
    make_df,
    make_report,
    collect_sorted,
    write_tables,
)
from tests.metrics import task_metrics

# Synthetic test data, deliberately malformed.
BAD_LINE = "not a report"


def make_line(time):
    return f"{time},1,50,0,2,0,10,52800"


def test_ingest_appends_only_new_files_and_recovers_from_crash(spark, tmp_path):
    feed = tmp_path / "feed"
    ingest = partial(
        run_ingest, spark, str(feed), f"{tmp_path}/reports", f"{tmp_path}/bad"
    )
    add_text_file(feed, [make_line(-1), BAD_LINE, make_line(5), make_line(5)])
    with crash_before_publishing("/bad/"):
        ingest()
    add_text_file(feed, [make_line(3600), ""])
    for _ in range(2):
        table = ingest().select("time", "hour_no")
        assert collect_sorted(table) == [(-1, -1), (5, 0), (5, 0), (3600, 1)]
        assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad").select("line")) == [
            ("",),
            (BAD_LINE,),
        ]
    assert (tmp_path / "reports/batch=1/hour_no=1").is_dir()


def test_parquet_ingest_loads_new_lines_from_known_source_file(spark, tmp_path):
    feed = tmp_path / "feed"
    for seq in (1, 2):
        add_parquet_file(feed, "report_lines", [(seq, "growing.csv", make_line(5))])
        table = run_ingest(
            spark,
            str(feed),
            f"{tmp_path}/reports",
            f"{tmp_path}/bad",
            line_format="parquet",
        )
    assert collect_sorted(table.select("seq")) == [(1,), (2,)]


def test_parquet_ingest_accepts_out_of_order_part_files(spark, tmp_path):
    feed = tmp_path / "feed"
    quarantine_path = f"{tmp_path}/bad"
    for seq in (5, 1):
        add_parquet_file(
            feed, "report_lines", [(seq, "a.csv", make_line(5)), (seq + 1, "a.csv", "")]
        )
        table = run_ingest(
            spark,
            str(feed),
            f"{tmp_path}/reports",
            quarantine_path,
            line_format="parquet",
        )
    assert collect_sorted(table.select("seq")) == [(1,), (5,)]
    assert collect_sorted(spark.read.parquet(quarantine_path).select("seq")) == [
        (2,),
        (6,),
    ]


def test_text_ingest_loads_appended_lines_but_fails_on_modified_lines(spark, tmp_path):
    feed = tmp_path / "feed"
    ingest = partial(
        run_ingest, spark, str(feed), f"{tmp_path}/reports", f"{tmp_path}/bad"
    )
    file = add_text_file(feed, [make_line(7)])
    ingest()
    file.write_text("\n".join([make_line(7), BAD_LINE, make_line(7), make_line(3)]))
    assert [row.time for row in ingest().sort("seq").collect()] == [7, 7, 3]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad").select("line")) == [
        (BAD_LINE,)
    ]
    file.write_text("\n".join([make_line(7), make_line(8), make_line(3)]))
    with pytest.raises(ValueError, match="have changed"):
        ingest()


def test_strict_load_fails_when_invalid_line_is_appended_to_loaded_file(
    spark, tmp_path
):
    feed = tmp_path / "feed"
    load = partial(
        run_strict_load, spark, str(feed), f"{tmp_path}/reports", f"{tmp_path}/manifest"
    )
    file = add_text_file(feed, [make_line(1)])
    load()
    file.write_text(f"{make_line(1)}\n{BAD_LINE}")
    with pytest.raises(ValueError, match="gained an invalid line"):
        load()


def test_strict_load_ingests_each_file_once_and_retries_repaired_file(spark, tmp_path):
    def load():
        manifest = run_strict_load(
            spark, str(feed), f"{tmp_path}/reports", f"{tmp_path}/manifest"
        )
        return [row[1:] for row in collect_sorted(manifest)]

    feed = tmp_path / "feed"
    add_text_file(feed, [make_line(1), make_line(2)])
    corrupt_file = add_text_file(feed, [make_line(3), BAD_LINE, BAD_LINE])
    with crash_before_publishing("/manifest/"):
        load()
    assert load() == [(2, 0, None, True, 2), (3, 2, 2, False, 0)]
    corrupt_file.write_text(make_line(3))
    assert load() == [(2, 0, None, True, 2), (1, 0, None, True, 1)]
    loaded = typed_table(spark, f"{tmp_path}/reports").read()
    assert collect_sorted(loaded.select("time")) == [(1,), (2,), (3,)]


def test_reject_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    bad_line_numbers = [1, 300, 301, 1000]
    lines = (
        BAD_LINE if line_no in bad_line_numbers else make_line(line_no)
        for line_no in range(1, 1001)
    )
    add_text_file(tmp_path / "feed", lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rejects = write_rejects(
            read_lines(spark, f"{tmp_path}/feed"), f"{tmp_path}/bad"
        )
    assert collect_sorted(rejects.select("line_no")) == [
        (line_no,) for line_no in bad_line_numbers
    ]


def test_exported_files_are_ordered_by_time_then_arrival(spark, tmp_path):
    arrivals = [(4, 100), (3, 3700), (2, 9), (1, 100), (5, 3600)]
    rows = [make_report(seq, time, vid=10 - seq) for seq, time in arrivals]
    reports = make_df(spark, rows, "position_reports").coalesce(1)
    export_lines(reports, f"{tmp_path}/out")
    rows_by_partition = {
        part.parent.name: [
            line.split(",")[:2] for line in part.read_text().splitlines()
        ]
        for part in tmp_path.glob("out/*/*.txt")
    }
    assert rows_by_partition == {
        "hour_no=0": [["9", "8"], ["100", "9"], ["100", "6"]],
        "hour_no=1": [["3600", "5"], ["3700", "7"]],
    }
    with pytest.raises(FileExistsError):
        export_lines(reports, f"{tmp_path}/out")


def test_merge_is_idempotent_after_crash(spark, awkward_dir, tmp_path):
    merge = partial(
        compaction.run_merge,
        read_table(spark, awkward_dir, "position_reports"),
        table_path(awkward_dir, "report_lines"),
        f"{tmp_path}/merged",
        f"{tmp_path}/bad",
        line_format="parquet",
    )
    with crash_before_publishing("/merged/batch=1"):
        merge()
    merge()
    assert_matches_sql(
        merge(), get_reference_sql(compaction.merge_lines_into_archive), awkward_dir
    )
    assert [batch.name for batch in tmp_path.glob("bad/batch=*")] == ["batch=0"]


def test_merge_reads_only_affected_hour_partitions(spark, tmp_path):
    archive = make_df(
        spark, [make_report(1, 5), make_report(2, 3605)], "position_reports"
    )
    feed = tmp_path / "feed"
    merged_dir = tmp_path / "merged"
    merge = partial(
        compaction.run_merge, archive, str(feed), str(merged_dir), f"{tmp_path}/bad"
    )
    add_text_file(feed, [make_line(3605)])
    merge()
    add_text_file(feed, [make_line(3606)])
    with unreadable(merged_dir.glob("*/hour_no=0/*.parquet")):
        table = merge()
    assert collect_sorted(table.select("time")) == [(5,), (3605,), (3606,)]


def test_merge_scans_each_input_twice_and_archive_copy_once(spark, tmp_path):
    n = 20_000
    data_dir = write_tables(
        tmp_path,
        position_reports=(make_report(seq, 0, pos=seq) for seq in range(n)),
        report_lines=(
            (seq, "a.csv", make_line(seq) if seq else BAD_LINE) for seq in range(n)
        ),
    )
    with task_metrics(spark) as metrics:
        merged = compaction.merge_lines_into_archive(spark, data_dir)
    assert merged.count() == 2 * n - 1
    assert metrics["inputRecords"] // n == 2 + 2 + 1


def test_merge_keeps_nulls_deduplicates_and_quarantines_all_invalid_lines(
    spark, tmp_path
):
    archived_rows = [
        make_report(1, 5),
        make_report(1, 5),
        make_report(2, 5),
        make_report(3, None),
        make_report(4, 6, vid=None),
    ]
    archived_rows += [make_report(5, -1), make_report(6, 2**63 - 1)]
    lines = [
        make_line("+005"),
        make_line(6),
        make_line(6),
        make_line(-1),
        make_line(2**63 - 1),
        None,
    ]
    lines += [make_line(-2), BAD_LINE, ""]
    add_parquet_file(
        tmp_path / "feed",
        "report_lines",
        [(seq, "a", line) for seq, line in enumerate(lines)] * 2,
    )
    paths = [f"{tmp_path}/{name}" for name in ("feed", "merged", "bad")]
    expected = [*(("archive", seq) for seq in range(1, 7)), ("lines", 1), ("lines", 6)]
    for _ in range(2):
        archive = make_df(spark, archived_rows, "position_reports")
        merged = compaction.run_merge(archive, *paths, line_format="parquet")
        assert collect_sorted(merged.select("origin", "seq")) == expected
        assert collect_sorted(spark.read.parquet(paths[2]).select("seq")) == [
            (7,),
            (7,),
            (8,),
            (8,),
        ]


def test_line_appended_during_merge_does_not_duplicate_archived_report(
    spark, tmp_path, monkeypatch
):
    def append_then_find_new(*args):
        file.write_text(f"{make_line(5)}\n{make_line(3605)}\n")
        return find_new(*args)

    file = add_text_file(tmp_path / "feed", [make_line(5)])
    find_new = compaction._not_yet_held
    monkeypatch.setattr(compaction, "_not_yet_held", append_then_find_new)
    archive = make_df(spark, [make_report(1, 3605)], "position_reports")
    merged = compaction.run_merge(
        archive, str(file), f"{tmp_path}/merged", f"{tmp_path}/bad"
    )
    assert collect_sorted(merged.select("time", "origin")) == [
        (5, "lines"),
        (3605, "archive"),
    ]


def test_single_correction_reads_and_rewrites_one_range_partition(spark, tmp_path):
    def apply_upserts(*seqs):
        rows = [
            make_report(seq, 9, correction_id=seq, issued=0, kind="upsert")
            for seq in seqs
        ]
        upserts = make_df(spark, rows, "report_corrections")
        return corrections.run_corrections(
            archive, upserts, str(tmp_path), rows_per_range=25
        )

    archive = make_df(
        spark, [make_report(seq**3, 0) for seq in range(100)], "position_reports"
    )
    apply_upserts()
    assert len(list(tmp_path.glob("version=0/range_no=*"))) == 4
    with unreadable(tmp_path.glob("version=0/range_no=[023]/*.parquet")):
        table = apply_upserts(40**3)
    assert [partition.name for partition in tmp_path.glob("version=1/range_no=*")] == [
        "range_no=1"
    ]
    assert spark.read.parquet(f"{tmp_path}/version=1").count() <= 30
    assert collect_sorted(table.groupBy("time").count()) == [(0, 99), (9, 1)]


def test_corrections_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    archive = read_table(spark, awkward_dir, "position_reports")
    correction_log = read_table(spark, awkward_dir, "report_corrections")
    for predicate in ("kind = 'delete'", "issued = 9", "true", "issued < 0"):
        table = corrections.run_corrections(
            archive, correction_log.filter(predicate), f"{tmp_path}/audited"
        )
    assert_matches_sql(
        table, get_reference_sql(corrections.apply_report_corrections), awkward_dir
    )
    assert len(list(tmp_path.glob("audited/version=*"))) == 3


def test_restatement_applies_updates_inserts_and_deletes_exactly_once(spark, tmp_path):
    def make_correction(kind, row):
        return row | {"correction_id": row["seq"], "issued": 0, "kind": kind}

    exits = [
        make_report(seq, time, lane=4) for seq, time in enumerate([10, 20, 3600, 7200])
    ]
    correction_log = [
        make_correction("upsert", exits[0] | {"time": 11000}),
        make_correction("delete", exits[2]),
    ]
    restate = partial(
        corrections.run_restatement,
        make_df(spark, exits, "position_reports"),
        make_df(spark, correction_log, "report_corrections"),
        str(tmp_path),
    )
    published = VersionedTable(spark, str(tmp_path), corrections.PUBLISHED_SCHEMA)
    with crash_before_publishing("/version=1"):
        restate()
    assert collect_sorted(published.read()) == [
        (0, 0, 10, 2),
        (1, 0, 3600, 1),
        (2, 0, 7200, 1),
    ]
    assert [change[0] for change in collect_sorted(restate())] == [0, 1, 3]
    assert collect_sorted(restate()) == []
    assert collect_sorted(published.read()) == [
        (0, 0, 20, 1),
        (2, 0, 7200, 1),
        (3, 0, 11000, 1),
    ]
    assert published.numbers() == [0, 1]


def test_average_loads_resume_after_crash(spark, awkward_dir, tmp_path):
    reports = read_complete_reports(spark, awkward_dir)
    with crash_before_publishing("/version=2"):
        incremental.run_average_loads(reports, str(tmp_path))
    table = incremental.run_average_loads(reports, str(tmp_path))
    assert_matches_sql(
        table, get_reference_sql(incremental.incremental_average_speeds), awkward_dir
    )


def test_late_data_updates_only_affected_hours_without_earlier_reports(spark, tmp_path):
    rows = [
        make_report(1, 500, speed=70, xway=1, received=500),
        make_report(2, 3700, received=3700),
        make_report(3, 100, speed=75, xway=2, received=7300),
    ]
    reports = make_df(spark, rows, "position_reports")
    initial = incremental.run_average_loads(reports, str(tmp_path), through_load=1)
    assert collect_sorted(initial) == [(0, 10, 1, 1, 1, 70, 0), (1, 10, 1, 0, 1, 50, 1)]
    for input_df in (reports.filter(F.col("seq") == 3), reports):
        revised = incremental.run_average_loads(input_df, str(tmp_path))
        assert collect_sorted(revised) == [
            (0, 10, 1, 2, 2, 72, 2),
            (1, 10, 1, 0, 1, 50, 1),
        ]
    final = incremental.run_average_loads(
        reports.limit(0), str(tmp_path), through_load=2
    )
    assert collect_sorted(final) == collect_sorted(revised)
    assert [partition.name for partition in tmp_path.glob("version=2/hour_no=*")] == [
        "hour_no=0"
    ]


@pytest.mark.parametrize("repeats_earlier_reports", [True, False])
def test_partial_hour_loads_do_not_lose_reports(
    spark, tmp_path, repeats_earlier_reports
):
    rows = [make_report(1, 10, speed=40), make_report(2, 40, speed=80)]
    rows.append(make_report(3, 70, speed=90, received=3600))
    for n, avg_speed in [(1, 40), (2, 60), (2, 60), (3, 70)]:
        input_df = make_df(
            spark, rows[0 if repeats_earlier_reports else n - 1 : n], "position_reports"
        )
        incremental.run_average_loads(input_df, str(tmp_path))
        table = incremental.read_averages(spark, str(tmp_path))
        assert collect_sorted(table.select("n_reports", "avg_speed")) == [
            (n, avg_speed)
        ]


def test_average_loads_list_table_versions_once_per_run(spark, tmp_path, monkeypatch):
    listings, original_numbered = [], Folder.numbered
    monkeypatch.setattr(
        Folder,
        "numbered",
        lambda *args: listings.append(args[1]) or original_numbered(*args),
    )
    reports = make_df(
        spark, [make_report(n, 3600 * n) for n in range(4)], "position_reports"
    )
    incremental.run_average_loads(reports, str(tmp_path))
    assert (listings.count("version"), listings.count("hour_no")) == (1, 3)
