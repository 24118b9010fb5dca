"""End-to-end tests for the core batch jobs, from text input to CSV output."""

import gzip
from random import Random

import pytest

from milepost.plans.core.jobs import (
    run_average_speed_job,
    run_exit_lane_job,
    run_radar_job,
)
from milepost.plans.core.radar import STANDARD_RADAR, Radar
from milepost.session import session_settings
from tests import worked_example
from tests.awkward import BAD_LINES
from tests.faults import crash_before_publishing
from tests.files import add_text_file, read_output_lines


@pytest.fixture
def feed(tmp_path):
    add_text_file(tmp_path / "feed", worked_example.LINES)
    return tmp_path / "feed"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_exit_lane_job(spark, feed, out):
    run_exit_lane_job(spark, str(feed), str(out))
    assert read_output_lines(out) == worked_example.EXIT_USAGE


def test_radar_job(spark, feed, out):
    run_radar_job(spark, str(feed), str(out), STANDARD_RADAR)
    assert read_output_lines(out) == worked_example.RADAR_HITS


def test_average_speed_job_writes_both_outputs(spark, feed, out):
    run_average_speed_job(
        spark, str(feed), f"{out}/averages", 10, fastest_path=f"{out}/fastest"
    )
    assert read_output_lines(out / "averages") == worked_example.AVERAGES
    assert read_output_lines(out / "fastest") == worked_example.FASTEST


def test_reads_single_gzip_file(spark, tmp_path, out):
    path = tmp_path / "reports.csv.gz"
    path.write_bytes(gzip.compress("\r\n".join(worked_example.LINES).encode()))
    run_radar_job(spark, str(path), str(out), STANDARD_RADAR)
    assert read_output_lines(out) == worked_example.RADAR_HITS


def test_ties_preserve_arrival_order_across_files_and_splits(spark, tmp_path, out):
    vids = Random(0).sample(range(100_000), 1500)
    for chunk in (vids[:100], vids[100:1100], vids[1100:]):
        add_text_file(tmp_path / "feed", (f"5,{vid},70,0,1,0,10,0" for vid in chunk))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_conf):
        run_radar_job(spark, f"{tmp_path}/feed", str(out), STANDARD_RADAR)
    assert read_output_lines(out) == [f"5,0,1500,[{' - '.join(map(str, vids))}]"]


def test_windows_are_exact_across_64_bit_time_range(spark, tmp_path, out):
    large_time = 3600 * 2**50
    times = [-(2**63), -3601, -3600, -1, 0, large_time - 1, large_time, 2**63 - 1]
    add_text_file(tmp_path / "feed", (f"{time},1,50,0,4,0,10,0" for time in times))
    run_exit_lane_job(spark, f"{tmp_path}/feed", str(out))
    expected = [
        f"{time},0,4,{2 if time == -3600 else 1}" for time in times if time != -1
    ]
    assert read_output_lines(out) == sorted(expected)


def test_averages_truncate_toward_zero_and_do_not_overflow(spark, tmp_path, out):
    speeds = [(1, -70), (1, -75), (2, 2**31 - 1), (2, 2**31 - 1)]
    add_text_file(
        tmp_path / "feed", (f"0,{vid},{speed},0,1,0,10,0" for vid, speed in speeds)
    )
    run_average_speed_job(spark, f"{tmp_path}/feed", str(out), 10)
    assert read_output_lines(out) == ["1,0,-72", f"2,0,{2**31 - 1}"]


# Synthetic lines, deliberately malformed. None of them would pass the radar filter.
@pytest.mark.parametrize(
    "line", ["", "1,2,3,0,1,1,50", "1,2,3,0,1,1,50,x", "1,2,3,0,1,1,50,2147483648"]
)
def test_strict_mode_fails_on_any_invalid_line_and_leaves_no_output(
    spark, feed, out, line
):
    add_text_file(feed, [line])
    with pytest.raises(Exception, match="invalid report line in .*0001.csv"):
        run_radar_job(spark, str(feed), str(out), STANDARD_RADAR)
    assert not out.exists()


def test_lenient_mode_quarantines_invalid_lines_unchanged(spark, feed, out):
    add_text_file(feed, BAD_LINES)
    run_radar_job(
        spark, str(feed), f"{out}/hits", STANDARD_RADAR, quarantine_path=f"{out}/bad"
    )
    assert read_output_lines(out / "hits") == worked_example.RADAR_HITS
    assert [
        row.line for row in spark.read.parquet(f"{out}/bad").sort("seq").collect()
    ] == BAD_LINES


def test_reversed_segment_range_produces_empty_output(spark, feed, out):
    run_radar_job(spark, str(feed), str(out), Radar(60, 12, 10, 1800))
    assert out.is_dir() and read_output_lines(out) == []


def test_job_fails_before_writing_if_output_exists(spark, feed, out):
    add_text_file(out / "fastest", ["earlier result"])
    with pytest.raises(FileExistsError):
        run_average_speed_job(
            spark, str(feed), f"{out}/all", 10, fastest_path=f"{out}/fastest"
        )
    assert read_output_lines(out) == ["earlier result"]


def test_duplicate_output_paths_are_rejected(spark, feed, out):
    with pytest.raises(ValueError, match="path of its own"):
        run_average_speed_job(spark, str(feed), str(out), 10, fastest_path=str(out))


@pytest.mark.parametrize(
    "values",
    [(60, 10, 12, 0), (60, 10, 12, -1), (None, 10, 12, 60), (60, "10", 12, 60)],
)
def test_invalid_radar_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Radar(*values)


def test_missing_segment_is_rejected_before_reading(spark, tmp_path, out):
    with pytest.raises(ValueError, match="segment"):
        run_average_speed_job(spark, f"{tmp_path}/absent", str(out), None)


@pytest.mark.parametrize("failing", ["averages", "fastest", "bad"])
def test_crash_leaves_no_partial_output_and_rerun_succeeds(spark, tmp_path, failing):
    feed = str(add_text_file(tmp_path / "feed", worked_example.LINES))
    out = tmp_path / "out"
    paths = {"fastest_path": f"{out}/fastest", "quarantine_path": f"{out}/bad"}
    with crash_before_publishing(f"/{failing}$"):
        run_average_speed_job(spark, feed, f"{out}/averages", 10, **paths)
    assert list(out.iterdir()) == []
    run_average_speed_job(spark, feed, f"{out}/averages", 10, **paths)
    assert read_output_lines(out / "fastest") == worked_example.FASTEST
    with pytest.raises(FileExistsError):
        run_average_speed_job(spark, feed, f"{out}/averages", 10, **paths)
