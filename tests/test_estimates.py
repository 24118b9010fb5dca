"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from itertools import combinations

import pandas as pd
import pytest

from milepost.plans.flow import sketches
from milepost.plans.quality.delivery import approx_delay_quantiles
from milepost.sources.tables import table_path


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reports(data_dir):
    complete = (
        pd.read_parquet(table_path(data_dir, "position_reports"))
        .dropna()
        .astype("int64")
    )
    return complete.assign(hour_no=complete.time // 3600)


def test_approx_distinct_vehicles_at_every_grouping_level(spark, data_dir, reports):
    groups = {("all", None, None): reports}
    groups |= {
        ("expressway", xway, None): rows for xway, rows in reports.groupby("xway")
    }
    groups |= {("hour", None, hour): rows for hour, rows in reports.groupby("hour_no")}
    groups |= {
        ("expressway_hour", *k): rows
        for k, rows in reports.groupby(["xway", "hour_no"])
    }

    estimates = sketches.approx_distinct_vehicles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.pop((row.level, row.xway, row.hour_no))
        assert row.n_reports == len(group)
        assert row.n_vehicles == pytest.approx(group.vid.nunique(), rel=0.05, abs=2)


def assert_overlaps_are_close(estimates, vids_by_xway):
    pairs = {(row.xway_a, row.xway_b): row for row in estimates}
    assert len(estimates) == len(pairs)
    assert sorted(pairs) == list(combinations(sorted(vids_by_xway), 2))
    for (a, b), row in pairs.items():
        union = vids_by_xway[a] | vids_by_xway[b]
        intersection = vids_by_xway[a] & vids_by_xway[b]
        assert row.n_either == pytest.approx(len(union), rel=0.05, abs=2)
        assert row.n_shared == pytest.approx(
            len(intersection), abs=max(2, 0.015 * len(union))
        )


def test_approx_shared_vehicles_per_expressway_pair(spark, data_dir, reports):
    vids_by_xway = {xway: set(rows.vid) for xway, rows in reports.groupby("xway")}
    estimates = sketches.approx_shared_vehicles(spark, data_dir).collect()
    assert_overlaps_are_close(estimates, vids_by_xway)


def test_vehicle_overlap_with_sketches_in_estimation_mode(spark):
    vid_ranges = {0: (0, 400_000), 1: (300_000, 600_000), 2: (700_000, 700_010)}
    ranges_df = spark.createDataFrame(
        [(xway, *bounds) for xway, bounds in vid_ranges.items()], ["xway", "lo", "hi"]
    )
    reports = ranges_df.selectExpr("xway", "explode(sequence(lo, hi - 1)) AS vid")
    vids_by_xway = {xway: set(range(*bounds)) for xway, bounds in vid_ranges.items()}
    assert_overlaps_are_close(
        sketches.estimate_vehicle_overlap(reports).collect(), vids_by_xway
    )


def test_approx_delay_quantiles(spark, data_dir, reports):
    delays = (reports.received - reports.time).groupby([reports.xway, reports.hour_no])
    estimates = approx_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == delays.ngroups
    for row in estimates:
        group = delays.get_group((row.xway, row.hour_no))
        assert (row.n_reports, row.max_delay) == (len(group), group.max())
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert value in group.values
            assert (
                (group < value).mean() - 0.002
                <= quantile
                <= (group <= value).mean() + 0.002
            )
