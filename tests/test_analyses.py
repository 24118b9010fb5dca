"""Small test cases with hand-computed results, mostly using non-default settings."""

from itertools import count

import pytest

from milepost.plans.core.radar import Radar
from milepost.plans.enforcement import radars
from milepost.plans.enforcement.fast_driving import find_episodes
from milepost.plans.flow.exits import find_peak_hours
from milepost.plans.flow.speeds import compute_speed_percentiles
from milepost.plans.movement.trips import find_trips
from milepost.plans.quality.gaps import interpolate_speeds
from milepost.plans.quality.tags import sensor_bias
from milepost.plans.safety.incidents import compute_speed_impact
from milepost.plans.safety.jams import find_jams
from milepost.plans.safety.platoons import find_platoons
from milepost.plans.safety.stops import find_stops, find_overlapping_stops
from tests.files import make_df, make_report, collect_sorted


@pytest.fixture
def scene(spark):
    """Return a factory that builds a reports DataFrame from column names and rows of values."""

    def build(columns, rows):
        seq_counter = count()
        reports = [
            make_report(next(seq_counter), **dict(zip(columns.split(), row)))
            for row in rows
        ]
        return make_df(spark, reports, "position_reports")

    return build


def test_average_speeders_are_sorted_numerically_across_id_ranges(scene):
    speeds = [(10**12, 51), (9, 50), (9, 51), (-3, 99), (70_000, 50), (10, 51)]
    reports = scene("time vid speed", [(0, vid, speed) for vid, speed in speeds])
    result = radars.list_average_speeders(reports, Radar(50, 10, 10, 60))
    assert collect_sorted(result) == [(0, 0, 4, 5, "[-3 - 9 - 10 - 1000000000000]")]


def test_passage_exactly_at_speed_limit_is_not_flagged(scene):
    reports = scene(
        "time vid pos", [(0, 1, 0), (120, 1, 5280), (0, 2, 0), (120, 2, 5281)]
    )
    result = radars.find_speeding_passages(reports, Radar(30, 10, 10, 60))
    assert collect_sorted(result.select("vid", "distance_ft")) == [(2, 5281)]


def test_invalid_zones_are_recorded_with_skip_reason(spark, scene, tmp_path):
    settings = [
        (1, None, 0, 10, 10, 40, 60),
        (2, 0, None, 10, 10, 40, 60),
        (3, 0, 0, 9, 10, 40, 0),
    ]
    zones = make_df(spark, settings, "radar_zones")
    hits = radars.run_zone_radars(
        scene("time", [(5,)]), zones, f"{tmp_path}/a", f"{tmp_path}/b"
    )
    assert collect_sorted(hits) == [(1, 0, 0, 5, 1, "[1]")]
    skipped = spark.read.parquet(f"{tmp_path}/b").select("zone_id", "reason")
    assert collect_sorted(skipped) == [(2, "missing_setting"), (3, "empty_window")]


def test_resent_report_does_not_extend_episode(scene):
    reports = scene(
        "time speed", [(0, 51), (60, 58), (90, 50), (90, 99), (120, 51), (181, 52)]
    )
    episodes = find_episodes(reports, threshold=50).select(
        "start_time", "end_time", "max_speed"
    )
    assert collect_sorted(episodes) == [(0, 60, 58), (120, 120, 51), (181, 181, 52)]


def test_peak_window_can_span_two_clock_hours(scene):
    reports = scene(
        "time lane", [(time, 4) for time in (0, 3500, 3599, 3600, 7099, 7100)]
    )
    peak = find_peak_hours(reports).select(
        "peak_start", "peak_reports", "clock_peak", "n_reports"
    )
    assert collect_sorted(peak) == [(3500, 4, 3, 6)]


def test_speed_percentiles_are_not_interpolated(spark, scene):
    reports = scene("time speed", [(0, speed) for speed in (10, 20, 30, 40)])
    result = compute_speed_percentiles(
        reports, make_df(spark, [], "road_segments"), percents=(25, 26, 100)
    )
    assert collect_sorted(result.select("p25", "p26", "p100", "n_above")) == [
        (10, 20, 40, None)
    ]


def test_trip_ends_after_exit_lane_or_inactivity_gap(scene):
    reports = scene("time lane", [(0, 0), (10, 2), (20, 4), (30, 4), (40, 2), (51, 2)])
    trips = find_trips(reports, max_gap=10).select(
        "trip_no", "start_time", "end_time", "complete"
    )
    assert collect_sorted(trips) == [
        (1, 0, 30, True),
        (2, 40, 40, False),
        (3, 51, 51, False),
    ]


@pytest.mark.parametrize(
    ("reach", "expected"), [(99, (0, None)), (100, (1, 10.0)), (7900, (2, 11.0))]
)
def test_interpolation_uses_anchors_within_max_gap_across_hours(scene, reach, expected):
    reports = scene("time speed", [(3550, 10), (3650, None), (11550, 90)])
    filled = interpolate_speeds(reports, reach).select("n_anchors", "filled_speed")
    assert collect_sorted(filled) == [expected]


def test_sensor_bias_tolerance_is_inclusive(scene):
    reported_speeds = (47, 48, 72, 73)
    rows = [
        (time, speed, speed, 88 * time) for speed in reported_speeds for time in (0, 30)
    ]
    verdicts = sensor_bias(
        scene("time vid speed pos", rows), min_steps=1, tolerance_percent=20
    )
    expected = list(zip(reported_speeds, ["low", "ok", "ok", "high"]))
    assert collect_sorted(verdicts.select("vid", "verdict")) == expected


def test_overlapping_incidents_count_shared_reports_independently(spark, scene):
    incidents = [
        (1, 0, 0, 10, 100, 200, None, None),
        (2, 0, 0, 11, 150, None, None, None),
    ]
    reports = scene("time speed", [(49, 99), (50, 60), (100, 20), (199, 10), (200, 40)])
    impact = compute_speed_impact(
        reports, make_df(spark, incidents, "incidents"), lead_seconds=50, upstream=1
    )
    assert collect_sorted(impact) == [(1, 1, 2, 60.0, 15.0), (2, 1, 2, 20.0, 25.0)]


def test_jam_spans_midnight_but_excludes_diagonal_cells(scene):
    reports = scene("time seg", [(86399, 10), (86400, 10), (86400, 9), (86700, 11)])
    jams = find_jams(reports, slow_below=51).select(
        "first_slot", "first_seg", "min_seg", "n_cells"
    )
    assert collect_sorted(jams) == [(287, 10, 9, 3), (289, 11, 11, 1)]


def test_stop_overlap_includes_interval_endpoints(scene):
    starts = {1: 3540, 2: 3630, 3: 3721}
    reports = scene(
        "time vid", [(t + 30 * n, vid) for vid, t in starts.items() for n in range(4)]
    )
    pairs = find_overlapping_stops(find_stops(reports)).select(
        "vid_a", "vid_b", "start_time", "end_time"
    )
    assert collect_sorted(pairs) == [(1, 2, 3630, 3630)]


def test_platoons_are_transitive_and_skip_vehicles_seen_once(scene):
    platoon_rows = [
        (time, vid, pos) for time in (0, 30) for vid, pos in [(3, 0), (1, 50), (2, 100)]
    ]
    seen_once_rows = [(60, vid, 0) for vid in range(100, 50_000)]
    platoons = find_platoons(
        scene("time vid pos", platoon_rows + seen_once_rows),
        max_feet=50,
        min_meetings=2,
    )
    assert collect_sorted(platoons) == [(1, 1, 3, 2), (2, 1, 3, 1), (3, 1, 3, 1)]
