"""Test that the rollup computes exact distinct vehicle counts with low shuffle volume."""

import re

from milepost.catalog import get_reference_sql
from milepost.operators import shuffles
from milepost.plans.flow.summaries import roll_up_traffic, traffic_rollup
from tests.compare import assert_matches_sql
from tests.files import make_df, make_report, collect_sorted, write_tables
from tests.metrics import task_metrics
from tests.test_query_plans import get_query_plan

DRIVES = [
    make_report(100 * seg + vid, seg, vid=vid, seg=seg)
    for seg in range(50)
    for vid in range(100)
]


def test_segment_visits_are_shuffled_twice_and_no_shuffle_is_reread(spark, tmp_path):
    data_dir = write_tables(tmp_path, position_reports=DRIVES)
    with task_metrics(spark) as metrics:
        actual = collect_sorted(traffic_rollup(spark, data_dir))
    assert ("network", None, None, None, None, 5000, 0, 0, 50, 100) in actual
    assert (
        metrics["shuffleReadRecords"]
        == metrics["shuffleWriteRecords"]
        < 2.5 * len(DRIVES)
    )


def test_vehicle_shuffles_exclude_totals_and_scale_partitions_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(shuffles, "_ROWS_PER_TASK", 500)
    plan = get_query_plan(roll_up_traffic(make_df(spark, DRIVES, "position_reports")))
    inputs = re.findall(
        r"Exchange\nInput.*: (.*)\nArguments: hashpartitioning\(.*vid#", plan
    )
    assert inputs and not any(re.search("sum|speed", columns) for columns in inputs)
    assert ", 20), REPARTITION_BY_NUM" in plan


def test_duplicate_reports_are_pre_aggregated_before_shuffle(spark):
    with task_metrics(spark) as metrics:
        actual = collect_sorted(
            roll_up_traffic(
                make_df(spark, [make_report(1, 0)] * 5000, "position_reports")
            )
        )
    assert [row[5:] for row in actual] == [(5000, 0, 0, 50, 1)] * 8
    assert metrics["shuffleWriteRecords"] < 500


def test_counts_are_exact_with_repeat_visits_duplicates_and_nulls(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "_ROWS_PER_TASK", 50)
    rows = [
        make_report(
            n,
            3600 * (n % 5 - 2),
            vid=n % 7,
            xway=n % 3,
            dir=n % 2,
            seg=n % 4,
            speed=n - 50,
        )
        for n in range(150)
    ]
    rows_with_nulls = [
        make_report(seq, 0) | {column: None}
        for seq, column in enumerate(
            ("time", "vid", "speed", "xway", "dir", "seg", "pos"), 150
        )
    ]
    data_dir = write_tables(tmp_path, position_reports=rows * 2 + rows_with_nulls)
    assert_matches_sql(
        traffic_rollup(spark, data_dir), get_reference_sql(traffic_rollup), data_dir
    )
