"""Tests for the core streaming jobs: window finalization, late data, restarts and end of input."""

from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest

from milepost.plans.core.radar import STANDARD_RADAR, Radar
from milepost.streaming.core import (
    run_average_speed_stream,
    run_exit_lane_stream,
    run_radar_stream,
)
from milepost.streaming.job import StreamRun
from tests import worked_example
from tests.awkward import BAD_LINES
from tests.faults import crash_before_publishing
from tests.files import add_text_file, read_output_lines


@pytest.fixture
def feed(tmp_path):
    return tmp_path / "feed"


@pytest.fixture
def count_exits(spark, tmp_path, feed):
    """Provide a runner that resumes the checkpointed exit-lane stream and returns all output."""

    def run(until, files_per_batch=None, strict=False, **settings):
        run_exit_lane_stream(
            spark,
            str(feed),
            f"{tmp_path}/usage",
            StreamRun(
                f"{tmp_path}/checkpoint", until, files_per_batch, trigger_seconds=0
            ),
            quarantine_path=None if strict else f"{tmp_path}/bad",
            **settings,
        )
        return read_output_lines(tmp_path / "usage")

    return run


def add_exit_files(feed, *times):
    """Write one file per event time, each containing a single exit-lane report."""
    for time in times:
        add_text_file(feed, [f"{time},1,50,0,4,0,10,52800"])


def test_hourly_window_closes_on_first_exit_report_of_next_hour(feed, count_exits):
    add_exit_files(feed, 100, 3599)
    add_text_file(feed, ["9000,1,50,0,2,0,10,52800"])
    assert count_exits("caught_up") == []
    add_exit_files(feed, 3600)
    assert count_exits("caught_up") == ["100,0,4,2"]


def test_out_of_order_reports_are_counted_until_window_closes(
    feed, count_exits, caplog
):
    add_exit_files(feed, 100, 50, 3700)
    assert count_exits("caught_up", files_per_batch=1) == ["50,0,4,2"]
    add_exit_files(feed, 200)
    assert count_exits("end_of_input") == ["3700,0,4,1", "50,0,4,2"]
    assert caplog.text.count("dropped late reports for 1 closed window") == 1


def test_allowed_lateness_keeps_window_open(feed, count_exits):
    add_exit_files(feed, 100, 3659)
    assert count_exits("caught_up", lateness_seconds=60) == []
    add_exit_files(feed, 200, 3660)
    assert count_exits("caught_up", lateness_seconds=60) == ["100,0,4,2"]


def test_end_of_input_emits_each_window_exactly_once_across_reruns(feed, count_exits):
    add_text_file(feed, worked_example.LINES)
    assert count_exits("end_of_input") == worked_example.EXIT_USAGE
    assert count_exits("end_of_input") == worked_example.EXIT_USAGE
    with pytest.raises(ValueError, match="has ended"):
        count_exits("caught_up")


def test_new_files_after_end_of_input_are_rejected(feed, count_exits):
    add_exit_files(feed, 100)
    count_exits("end_of_input")
    add_exit_files(feed, 7200)
    with pytest.raises(ValueError, match="0001.csv has arrived since"):
        count_exits("end_of_input")


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_windows_are_exact_across_64_bit_time_range(feed, count_exits, files_per_batch):
    times = [
        -(2**63),
        -4 * 10**12,
        -3601,
        -1,
        0,
        3600 * 2**50 - 1,
        3600 * 2**50,
        2**63 - 1,
    ]
    add_exit_files(feed, *times)
    assert count_exits("end_of_input", files_per_batch) == sorted(
        f"{time},0,4,1" for time in times
    )


def test_running_stream_processes_new_files_until_stopped(
    spark, tmp_path, feed, count_exits
):
    def await_batches(count):
        deadline = monotonic() + 120
        while len(list(tmp_path.glob("usage/batch=*"))) < count:
            assert monotonic() < deadline and not stream_future.done()
            sleep(0.1)

    add_exit_files(feed, 100, 3600)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(count_exits, "stopped")
        try:
            await_batches(1)
            add_exit_files(feed, 7200)
            await_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert stream_future.result() == ["100,0,4,1", "3600,0,4,1"]


def test_stream_with_new_checkpoint_fails_if_output_exists(tmp_path, feed, count_exits):
    add_exit_files(feed, 100)
    add_text_file(tmp_path / "usage", ["earlier result"])
    with pytest.raises(FileExistsError):
        count_exits("end_of_input")


def test_invalid_lines_are_quarantined_exactly_once_after_crash(
    spark, tmp_path, feed, count_exits
):
    add_text_file(feed, worked_example.LINES + BAD_LINES)
    with crash_before_publishing("/bad/batch="):
        count_exits("end_of_input")
    assert count_exits("end_of_input") == worked_example.EXIT_USAGE
    quarantine = spark.read.parquet(f"{tmp_path}/bad").sort("seq")
    assert [row.line for row in quarantine.collect()] == BAD_LINES


# Synthetic lines, deliberately malformed. Neither would pass the exit-lane filter.
@pytest.mark.parametrize("line", ["", "200,1,50,0,2,0,10,x"])
def test_strict_stream_fails_on_invalid_line_and_resumes_with_quarantine(
    spark, tmp_path, feed, count_exits, line
):
    add_exit_files(feed, 100, 3600)
    assert count_exits("caught_up", strict=True) == ["100,0,4,1"]
    add_text_file(feed, ["3700,1,50,0,4,0,10,52800", line, "7200,1,50,0,4,0,10,52800"])
    with pytest.raises(Exception, match="invalid report line in .*0002.csv"):
        count_exits("caught_up", strict=True)
    assert read_output_lines(tmp_path / "usage") == ["100,0,4,1"]
    assert count_exits("end_of_input") == ["100,0,4,1", "3600,0,4,2", "7200,0,4,1"]
    assert [row.line for row in spark.read.parquet(f"{tmp_path}/bad").collect()] == [
        line
    ]


def run_radar(spark, tmp_path, radar, files_per_batch=None):
    run_config = StreamRun(f"{tmp_path}/checkpoint", "end_of_input", files_per_batch)
    output_dir = tmp_path / "hits"
    run_radar_stream(
        spark,
        f"{tmp_path}/feed",
        str(output_dir),
        radar,
        run_config,
        quarantine_path=f"{tmp_path}/bad",
    )
    return read_output_lines(output_dir)


def test_speeder_lists_preserve_arrival_order_across_micro_batches(
    spark, tmp_path, feed
):
    add_text_file(feed, worked_example.LINES[:2])
    add_text_file(feed, worked_example.LINES[2:])
    assert run_radar(spark, tmp_path, STANDARD_RADAR, 1) == worked_example.RADAR_HITS


def test_radar_windows_of_any_length_are_aligned_to_time_zero(spark, tmp_path, feed):
    add_text_file(feed, (f"{time},{time},70,0,1,0,10,0" for time in (-7, -1, 0, 6, 7)))
    hits = run_radar(spark, tmp_path, Radar(60, 10, 12, 7))
    assert hits == ["-7,0,2,[-7 - -1]", "0,0,2,[0 - 6]", "7,0,1,[7]"]


def test_restart_completes_both_outputs_after_crash_between_writes(
    spark, tmp_path, feed
):
    def run():
        run_average_speed_stream(
            spark,
            str(feed),
            f"{tmp_path}/averages",
            10,
            StreamRun(
                f"{tmp_path}/checkpoint", "end_of_input", max_files_per_trigger=1
            ),
            fastest_path=f"{tmp_path}/fastest",
            quarantine_path=f"{tmp_path}/bad",
        )

    add_text_file(feed, worked_example.LINES[:13])
    add_text_file(feed, worked_example.LINES[13:])
    with crash_before_publishing("/fastest/batch="):
        run()
    assert read_output_lines(tmp_path / "averages") and not read_output_lines(
        tmp_path / "fastest"
    )
    run()
    assert read_output_lines(tmp_path / "averages") == worked_example.AVERAGES
    assert read_output_lines(tmp_path / "fastest") == worked_example.FASTEST
