"""Test named queries on small tables with hand-computed expected results."""

import random
from collections import Counter

import pytest

from milepost.catalog import named_queries
from milepost.plans.enforcement.sites import choose_sites
from milepost.plans.flow.tolls import run_toll_job
from tests.files import make_df, make_report, collect_sorted, write_tables

QUERIES = named_queries()
# The default report's segment has a speed limit of 60; the next segment's limit is unknown.
SEGMENTS = [(1, 0, 0, 10, 60, False), (2, 0, 0, 11, None, False)]


def make_reports(columns, rows):
    return [
        make_report(seq, **dict(zip(columns.split(), row)))
        for seq, row in enumerate(rows)
    ]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that takes report column names, report rows and any extra tables."""

    def run_query(query_name, columns, rows, **tables):
        data_dir = write_tables(
            tmp_path, position_reports=make_reports(columns, rows), **tables
        )
        return collect_sorted(QUERIES[query_name](spark, data_dir))

    return run_query


def test_lost_reports_in_long_gap_are_attributed_to_hours_they_were_due(ask):
    rows = [
        (3270, 0, 0),
        (3300, 2, 2000),
        (3930, 2, 44_000),
        (3960, 4, 46_000),
        (4500, 2, 50_000),
    ]
    actual = ask("lost_report_rates", "time lane pos", rows)
    assert actual == [(0, 0, 1, 9, 0.9), (1, 0, 2, 11, 11 / 13)]


@pytest.mark.parametrize(
    "trip_reports", [(30, 60), (10, 20)], ids=["long trips", "short trips"]
)
def test_loss_estimate_approximates_deleted_report_count(ask, trip_reports):
    rng, sent = random.Random(0), []
    for vid, start in enumerate(range(0, 9000, 7)):
        lanes = [0, *[2] * rng.randint(*trip_reports), 4]
        sent += [
            (start + 30 * step, vid, lane, 2000 * step)
            for step, lane in enumerate(lanes)
        ]
    # Outside an outage, a report lost on a ramp leaves no detectable gap.
    deleted = {row for row in sent if row[2] == 2 and rng.random() < 0.02}
    deleted |= {row for row in sent if 3300 <= row[0] < 4200}
    actual = ask("lost_report_rates", "time vid lane pos", set(sent) - deleted)
    expected = Counter(time // 3600 for time, *_ in deleted)
    assert {hour: n_lost for hour, _, _, n_lost, _ in actual} == pytest.approx(
        expected, rel=0.1
    )


def test_sign_compliance_is_measured_until_next_limit_change(ask):
    limit_changes = [
        (1, 100, 0, 0, 10, 30),
        (2, 100, 0, 0, 10, 40),
        (3, 200, 0, 0, 10, None),
    ]
    rows = [(99, 90, 2), (100, 40, 2), (199, 50, 1), (150, 90, 4), (200, 90, 2)]
    actual = ask(
        "sign_compliance", "time speed lane", rows, limit_changes=limit_changes
    )
    assert actual == [(2, 0, 0, 10, 100, 40, 2, 45.0, 0.5)]


def test_vehicle_approaching_incident_is_warned_once(ask):
    log = [
        (1, 0, 0, 20, 100, 500, "crash", ""),
        (2, 0, 0, 20, 0, None, " False_Alarm", ""),
    ]
    rows = [
        (70, 1, 17),
        (100, 2, 15),
        (130, 2, 16),
        (160, 2, 17),
        (200, 3, 21),
        (500, 4, 20),
    ]
    assert ask("incident_warnings", "time vid seg", rows, incidents=log) == [
        (1, 2, 130, 4, 50)
    ]


def test_replay_drops_only_out_of_range_vehicle_ids(ask):
    rows = [(10, 1, 4), (20, 2**31, 4), (30, 1, 2), (3600, 1, 4)]
    assert ask("replay_exit_lane_usage", "time vid lane", rows) == [
        (0, 0, 2, 1),
        (1, 0, 1, 1),
    ]


def test_wrong_way_run_requires_three_backward_steps(ask):
    positions = [900, 800, 700, 750, 600, 500, 100, 100]
    actual = ask(
        "wrong_way_runs", "time pos", [(30 * n, pos) for n, pos in enumerate(positions)]
    )
    assert actual == [(1, 90, 180, 0, 0, 3, 650)]


def test_travel_time_requires_entry_and_exit_via_adjacent_segments(ask):
    routes = {1: [9, 10, 10, 11], 2: [9, 10, 10, 10, 11], 3: [8, 10, 11]}
    rows = [
        (30 * n, vid, seg)
        for vid, route in routes.items()
        for n, seg in enumerate(route)
    ]
    assert ask("segment_travel_times", "time vid seg", rows) == [
        (0, 0, 0, 10, 2, 75.0, 90)
    ]


def test_journey_spans_last_entry_to_first_exit(ask):
    ramps = [
        (0, 0, 1),
        (100, 0, 2),
        (400, 4, 7),
        (430, 4, 8),
        (1000, 0, 2),
        (1500, 4, 7),
    ]
    actual = ask(
        "origin_destination_matrix",
        "time lane seg",
        [*ramps, (2000, 0, 2), (9201, 4, 7)],
    )
    assert actual == [(0, 2, 0, 7, 2, 400.0, 500)]


def test_reports_within_allowed_lateness_are_not_dropped(ask):
    exits = [(time, 4, 50) for time in (-(2**63), 10, 3659, 20, 3660, 30)]
    actual = ask("late_report_audit", "time lane seg", exits)
    first_hour = [row[1:] for row in actual if row[2] == 0]
    assert first_hour == [(0, 0, 3, 2), (60, 0, 3, 1), (900, 0, 3, 0), (3600, 0, 3, 0)]


def test_minimum_timestamp_has_null_window_start(ask):
    actual = ask("average_speed_radar", "time speed", [(-(2**63), 70), (5, 70)])
    assert actual == [(None, 0, 1, 1, "[1]"), (0, 0, 1, 1, "[1]")]


def test_log_distinguishes_out_of_order_from_dropped_reports(ask):
    exits = [(time, 4, 50) for time in (100, 100, 50, 3600, 3599)]
    actual = ask("stream_out_of_order_log", "time lane seg", exits)
    assert actual == [
        ("exit", 2, 50, 1, 0, 100, False),
        ("exit", 4, 3599, 1, 0, 3600, True),
    ]


def test_delivery_outage_causes_gap_only_in_received_time(ask):
    rows = [(0, 0, 0), (120, 500, 0), (241, 501, 0), (0, 0, 9), (999, 999, 9)]
    actual = ask("feed_silences", "time received xway", rows, road_segments=SEGMENTS)
    assert actual == [(0, "received", 0, 500, 500), (0, "sent", 120, 241, 121)]


def test_rollup_counts_distinct_vehicles_at_every_level(ask):
    rows = [(0, 1, 70, 10, 2), (30, 1, 75, 11, 4), (3600, 2, 60, 10, 2)]
    actual = ask("traffic_rollup", "time vid speed seg lane", rows)
    assert len(actual) == 5 + 3 * 3
    assert ("network", None, None, None, None, 3, 1, 2, 68, 2) in actual
    assert ("direction", 0, 0, 0, None, 2, 1, 2, 72, 1) in actual
    assert ("segment", None, 0, 0, 10, 2, 0, 1, 65, 2) in actual


def test_repeat_speeder_requires_violations_in_three_half_hour_windows(ask):
    rows = [(0, 1, 61), (30, 1, 80), (1800, 1, 80), (3600, 1, 65)]
    rows += [(0, 2, 99), (1799, 2, 99), (1800, 2, 99), (3600, 2, 60)]
    tables = {"road_segments": SEGMENTS, "vehicles": [(1, "TEST 1", "car", None)]}
    actual = ask("repeat_speeders", "time vid speed", rows, **tables)
    assert actual == [(1, 3, 4, 20, 30, True, "TEST 1")]


def test_fleet_scorecard_excludes_segments_with_unknown_limit(ask):
    fleet = [
        (1, None, " Van", 7),
        (2, None, "van", 7),
        (3, None, None, 7),
        (4, None, "van", None),
    ]
    rows = [
        (0, 1, 61, 10),
        (30, 1, 70, 10),
        (0, 2, 60, 10),
        (30, 2, 50, 10),
        (60, 2, 99, 11),
    ]
    tables = {"road_segments": SEGMENTS, "vehicles": fleet}
    actual = ask(
        "fleet_speeding_scorecard",
        "time vid speed seg",
        [*rows, (0, 4, 99, 10)],
        **tables,
    )
    assert actual == [(7, "unknown", 1, 0, 0, 0, None), (7, "van", 2, 4, 2, 1, 0.5)]


def test_congestion_toll_lasts_five_minutes_and_is_charged_on_entry(spark, tmp_path):
    jam = [(0, 1, 10, 2), (30, 1, 10, 2), (59, 2, 99, 2), (50, 9, 0, 0)]
    later = [
        (60, 1, 50, 0),
        (181, 1, 50, 0),
        (359, 3, 50, 0),
        (360, 4, 50, 0),
        (100, 5, 50, 4),
    ]
    reports = make_df(
        spark, make_reports("time vid speed lane", jam + later), "position_reports"
    )
    accounts = collect_sorted(run_toll_job(reports, f"{tmp_path}/out"))
    assert accounts == [
        (1, 2, 1, 2),
        (2, 1, 0, 0),
        (3, 1, 1, 2),
        (4, 1, 0, 0),
        (9, 1, 0, 0),
    ]
    tolls, charges = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("tolls", "charges")
    )
    assert collect_sorted(tolls) == [(0, 0, 10, minute, 2) for minute in range(1, 6)]
    assert collect_sorted(charges) == [(1, 181, 0, 0, 10, 2), (3, 359, 0, 0, 10, 2)]


@pytest.mark.parametrize("n_reports", [6, 400])
def test_radar_sites_match_greedy_max_coverage(spark, n_reports):
    rng = random.Random(n_reports)
    domains = (
        [0],
        range(80),
        [0, 1],
        [-1, 0, 1, 2, 4, 5, 50, 97, 98, 99, 100],
        [60, 61, 90],
    )
    rows = [tuple(map(rng.choice, domains)) for _ in range(n_reports)]
    speeders = {
        (xway, start): {
            r[1] for r in rows if r[2] == xway and 0 <= r[3] - start <= 2 and r[4] > 60
        }
        for xway in (0, 1)
        for start in range(98)
    }
    expected, covered = [], set()
    for rank in range(1, 11):
        site = max(speeders, key=lambda site: len(speeders[site] - covered))
        if newly_covered := speeders[site] - covered:
            covered |= newly_covered
            expected.append(
                (rank, *site, len(speeders[site]), len(newly_covered), len(covered))
            )
    reports = make_df(
        spark, make_reports("time vid xway seg speed", rows), "position_reports"
    )
    assert collect_sorted(choose_sites(reports)) == expected != []
