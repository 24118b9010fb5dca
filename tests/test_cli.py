"""Tests for the command-line interface."""

import pytest

from milepost.catalog import named_queries
from milepost.cli import main
from tests import worked_example
from tests.files import add_text_file, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")

RADAR_COMMAND = "radar --speed-limit 60 --start-segment 10 --end-segment 12"


@pytest.fixture
def run(tmp_path):
    feed = add_text_file(tmp_path / "feed", worked_example.LINES)
    path_args = ["--input", str(feed), "--output", f"{tmp_path}/out"]
    return lambda command: main(
        [arg.format(tmp_path) for arg in command.split()] + path_args
    )


def test_runs_batch_job(run, tmp_path):
    run(f"{RADAR_COMMAND} --window-seconds 1800")
    assert read_output_lines(tmp_path / "out") == worked_example.RADAR_HITS


def test_runs_job_with_two_outputs(run, tmp_path):
    run("averages --segment 10 --fastest-output {}/fastest")
    assert read_output_lines(tmp_path / "out") == worked_example.AVERAGES
    assert read_output_lines(tmp_path / "fastest") == worked_example.FASTEST


@pytest.mark.parametrize("mode", ["--quarantine {}/bad", "--strict"])
def test_checkpoint_option_enables_streaming(run, tmp_path, mode):
    run("exit-lanes --checkpoint {}/checkpoint --until caught_up " + mode)
    assert read_output_lines(tmp_path / "out") == sorted(
        {*worked_example.EXIT_USAGE} - {"10805,2,4,1"}
    )


@pytest.mark.parametrize("mode", ["", "--checkpoint {}/checkpoint --until caught_up"])
def test_ingest(spark, run, tmp_path, mode):
    run("ingest --quarantine {}/bad " + mode)
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(worked_example.LINES)


@pytest.mark.parametrize(
    "command",
    [
        RADAR_COMMAND,
        f"{RADAR_COMMAND} --window-seconds 0",
        "exit-lanes --checkpoint {}/checkpoint",
        "exit-lanes --strict --quarantine {}/bad",
        "ingest",
        "exit-lanes --lateness-seconds 0",
        "exit-lanes --until caught_up",
        "exit-lanes --max-files-per-trigger 1",
    ],
)
def test_missing_or_invalid_arguments_are_usage_errors(run, tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert not (tmp_path / "out").exists()


def test_query_command_writes_parquet(spark, sample_dir, tmp_path):
    main(
        ["query", "feed_silences", "--data", sample_dir, "--output", f"{tmp_path}/out"]
    )
    assert "gap_seconds" in spark.read.parquet(f"{tmp_path}/out").columns


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys() and all(descriptions.values())
