"""Streams give the same result however their input is cut and wherever they crash."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from milepost.catalog import get_reference_sql
from milepost.plans.archive.ingest import typed_table
from milepost.sources.lines import LINE_SCHEMA
from milepost.sources.stored import AppendTable
from milepost.sources.tables import read_table, table_path
from milepost.streaming import (
    alerts,
    disorder,
    exits,
    ingest,
    live_map,
    sessions,
    steps,
    stops,
)
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.job import StreamRun
from tests.compare import assert_matches_sql
from tests.faults import crash_before_publishing
from tests.files import (
    add_parquet_file,
    make_df,
    make_report,
    collect_sorted,
    write_tables,
)

# Reports are delivered up to this late, and the streams wait just as long.
LATENESS = 200

WINDOWED_STREAMS = {
    exits.stream_exit_lane_deduplicated: (
        exits.run_distinct_exit_stream,
        exits.DISTINCT_SCHEMA,
    ),
    live_map.stream_rolling_segment_speed: (
        live_map.run_rolling_speed_stream,
        live_map.ROLLING_SCHEMA,
    ),
    sessions.stream_vehicle_sessions: (
        sessions.run_session_stream,
        sessions.SESSION_SCHEMA,
    ),
    stops.stream_stopped_vehicles: (stops.run_stop_stream, stops.STOP_SCHEMA),
    alerts.stream_posted_limit_alerts: (alerts.run_alert_stream, alerts.ALERT_SCHEMA),
    alerts.stream_speeder_exits: (
        alerts.run_speeder_exit_stream,
        alerts.SPEEDER_EXIT_SCHEMA,
    ),
    steps.stream_hourly_winners: (
        steps.run_winner_stream,
        steps.FASTEST_VEHICLE_SCHEMA,
    ),
}


def add_table_in_chunks(data_dir, table, feed, arrival, cuts):
    """Deliver a table as one file for each stretch of `arrival` values between the cuts."""
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    for piece in range(len(cuts) + 1):
        arriving = [
            row for row in rows if sum(arrival(row) >= cut for cut in cuts) == piece
        ]
        assert arriving
        add_parquet_file(feed, table, arriving)


def crash_and_resume(spark, tmp_path, run_stream, crash_at, **settings):
    run = StreamRun(f"{tmp_path}/checkpoint", "end_of_input", max_files_per_trigger=1)
    start = partial(
        run_stream, spark, f"{tmp_path}/feed", f"{tmp_path}/out", run, **settings
    )
    with crash_before_publishing(crash_at):
        start()
    start()


@pytest.mark.parametrize("query", WINDOWED_STREAMS, ids=lambda query: query.__name__)
def test_windowed_streams(spark, awkward_dir, tmp_path, query):
    def arrival(row):
        return (row["time"] or 0) + row["seq"] // 10**10 * 37 % LATENESS

    # The cuts fall in the thick of the traffic, so state has to be carried across them.
    add_table_in_chunks(
        awkward_dir, "position_reports", tmp_path / "feed", arrival, [0, 3650]
    )
    run_stream, schema = WINDOWED_STREAMS[query]
    settings = {"lateness_seconds": LATENESS}
    if run_stream is alerts.run_alert_stream:
        settings["segments"] = read_table(spark, awkward_dir, "road_segments")
    crash_and_resume(spark, tmp_path, run_stream, "/version=1|/out/batch=2", **settings)
    written = AppendTable(spark, f"{tmp_path}/out", schema).read()
    assert_matches_sql(written, get_reference_sql(query), awkward_dir)


@pytest.mark.parametrize(
    "query, run_stream, schema",
    [
        (
            exits.stream_exit_lane_drop_late,
            exits.run_on_time_exit_stream,
            exits.ON_TIME_SCHEMA,
        ),
        (
            disorder.stream_out_of_order_log,
            disorder.run_disorder_stream,
            disorder.DISORDER_SCHEMA,
        ),
    ],
    ids=["dropping", "logging"],
)
def test_late_reports(spark, awkward_dir, tmp_path, query, run_stream, schema):
    cuts = [0, 3600, 3700]
    feed = tmp_path / "feed"
    add_table_in_chunks(
        awkward_dir, "position_reports", feed, lambda row: row["received"], cuts
    )
    crash_and_resume(spark, tmp_path, run_stream, "/version=1")
    written = AppendTable(spark, f"{tmp_path}/out", schema).read()
    assert_matches_sql(written, get_reference_sql(query), awkward_dir)


def run_file_by_file(spark, tmp_path, run_stream, schema, files, **settings):
    for reports in files:
        add_parquet_file(tmp_path / "feed", "position_reports", reports)
    run = StreamRun(f"{tmp_path}/checkpoint", "end_of_input", max_files_per_trigger=1)
    run_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/out", run, **settings)
    return AppendTable(spark, f"{tmp_path}/out", schema).read()


def test_a_redelivered_report_does_not_reopen_its_hour(spark, tmp_path):
    first = make_report(1, 100, lane=4)
    second = make_report(2, 3700, lane=4)
    stream = (exits.run_on_time_exit_stream, exits.ON_TIME_SCHEMA)
    written = run_file_by_file(spark, tmp_path, *stream, [[first, second], [first]])
    assert collect_sorted(written) == [(100, 0, 4, 1), (3700, 0, 4, 1)]


@pytest.mark.parametrize(
    "query, lane",
    [
        (exits.stream_exit_lane_deduplicated, 4),
        (live_map.stream_rolling_segment_speed, 2),
        (sessions.stream_vehicle_sessions, 2),
    ],
)
def test_a_time_from_the_far_future_costs_a_replay_nothing(
    spark, tmp_path, query, lane
):
    times = [[100, 1_700_000_000_000, 5 * 10**12], [200], [300, 5 * 10**12 + 100, 500]]
    files = [[make_report(time, time, lane=lane) for time in file] for file in times]
    patient = {"lateness_seconds": REPLAY_LATENESS}
    written = run_file_by_file(
        spark, tmp_path, *WINDOWED_STREAMS[query], files, **patient
    )
    uncut = write_tables(tmp_path / "uncut", position_reports=sum(files, []))
    assert_matches_sql(written, get_reference_sql(query), uncut)


@pytest.mark.parametrize(
    "query", [sessions.stream_vehicle_sessions, stops.stream_stopped_vehicles]
)
def test_reports_in_time_order_are_never_late_however_extreme(spark, tmp_path, query):
    starts = (-5 * 10**12, 0, 2 * 10**12 - 250, 5 * 10**12)
    times = [
        start + offset for start in starts for offset in (0, 100, 200, 300, 400, 521)
    ]
    reports = [make_report(seq, time) for seq, time in enumerate(times)]
    files = [reports[:3], reports[3:15], reports[15:20], reports[20:22], reports[22:]]
    written = run_file_by_file(spark, tmp_path, *WINDOWED_STREAMS[query], files)
    uncut = write_tables(tmp_path / "uncut", position_reports=reports)
    assert_matches_sql(written, get_reference_sql(query), uncut)


def test_latest_positions(spark, awkward_dir, tmp_path):
    feed = tmp_path / "feed"
    add_table_in_chunks(
        awkward_dir, "position_reports", feed, lambda row: row["seq"] % 7, [2, 5]
    )
    crash_and_resume(spark, tmp_path, live_map.run_position_stream, "/batch=2")
    positions = live_map.PositionTable(spark, f"{tmp_path}/out").read()
    assert_matches_sql(
        positions, get_reference_sql(live_map.stream_latest_positions), awkward_dir
    )


def test_compacting_the_position_table_keeps_the_newest_and_the_first(spark, tmp_path):
    table = live_map.PositionTable(spark, str(tmp_path), compact_every=2)
    batches = [
        make_report(1, 50),
        make_report(2, 90),
        make_report(3, 10),
        make_report(4, 70, vid=2),
    ]
    for batch in (0, 1, 2, 2, 2, 3, 3, 4, 5):
        table.upsert(make_df(spark, [batches[batch % 4]], "position_reports"), batch)
    assert collect_sorted(table.read().select("vid", "time", "first_time")) == [
        (1, 90, 10),
        (2, 70, 70),
    ]
    kept = {part.name for part in tmp_path.glob("*/*")}
    assert kept == {"version=2", "batch=3", "version=4", "batch=5"}


def test_ingest(spark, awkward_dir, tmp_path):
    feed, bad = tmp_path / "feed", f"{tmp_path}/bad"
    add_table_in_chunks(
        awkward_dir, "report_lines", feed, lambda row: row["seq"], [2000, 5000]
    )
    settings = {"quarantine_path": bad, "line_format": "parquet"}
    crash_and_resume(
        spark, tmp_path, ingest.run_ingest_stream, "/bad/batch=1", **settings
    )
    account = ingest.reconcile_source_files(
        typed_table(spark, f"{tmp_path}/out").read(),
        AppendTable(spark, bad, LINE_SCHEMA).read(),
    )
    assert_matches_sql(
        account, get_reference_sql(ingest.stream_ingest_reports), awkward_dir
    )
