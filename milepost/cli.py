"""Command-line interface for the core jobs (batch or streaming) and all named queries."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from milepost.catalog import named_queries
from milepost.plans.archive.ingest import run_ingest
from milepost.plans.core.jobs import (
    run_average_speed_job,
    run_exit_lane_job,
    run_radar_job,
)
from milepost.plans.core.radar import Radar
from milepost.sources.lines import LineFormat
from milepost.sources.sinks import require_new_paths, write_table
from milepost.streaming.core import (
    run_average_speed_stream,
    run_exit_lane_stream,
    run_radar_stream,
)
from milepost.streaming.ingest import run_ingest_stream
from milepost.streaming.job import StreamRun, Until


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a usage error on invalid arguments or existing outputs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="milepost", description="Road-traffic analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_feed_options(add_command("exit-lanes", _run_exit_lanes))

    radar = _add_feed_options(add_command("radar", _run_radar))
    radar.add_argument(
        "--speed-limit", type=int, required=True, help="a hit is strictly faster"
    )
    radar.add_argument(
        "--start-segment", type=int, required=True, help="first segment watched"
    )
    radar.add_argument(
        "--end-segment", type=int, required=True, help="last segment watched"
    )
    radar.add_argument(
        "--window-seconds", type=int, required=True, help="length of a window"
    )

    averages = _add_feed_options(add_command("averages", _run_averages))
    averages.add_argument(
        "--segment", type=int, required=True, help="the segment to average in"
    )
    averages.add_argument(
        "--fastest-output", help="new folder for the fastest vehicles"
    )

    _add_feed_options(add_command("ingest", _run_ingest), windowed=False)

    query = add_command("query", _run_query)
    query.add_argument("name", help="one of the names that `list` shows")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--output", required=True, help="new folder for the result")

    add_command("list", _list)
    return parser


def _add_feed_options(parser: ArgumentParser, windowed: bool = True) -> ArgumentParser:
    parser.add_argument("--input", required=True, help="file or folder of report lines")
    parser.add_argument("--output", required=True, help="folder for the result")
    on_error = parser.add_mutually_exclusive_group(required=not windowed)
    on_error.add_argument(
        "--quarantine", help="put invalid lines here instead of failing"
    )
    if windowed:
        on_error.add_argument(
            "--strict", action="store_true", help="fail on them, even as a stream"
        )
    parser.add_argument("--line-format", choices=get_args(LineFormat), default="text")
    stream = parser.add_argument_group("streaming")
    stream.add_argument(
        "--checkpoint", help="run as a stream that keeps its progress here"
    )
    stream.add_argument("--until", choices=get_args(Until), help="default: stopped")
    stream.add_argument("--max-files-per-trigger", type=int)
    if windowed:
        stream.add_argument("--lateness-seconds", type=int, help="default: 0")
    return parser


def _run_exit_lanes(args: Namespace) -> None:
    """Count exit-lane reports per expressway and hour."""
    _run_feed_job(args, run_exit_lane_job, run_exit_lane_stream)


def _run_radar(args: Namespace) -> None:
    """List eastbound speeding reports per expressway and window."""
    radar = Radar(
        args.speed_limit, args.start_segment, args.end_segment, args.window_seconds
    )
    _run_feed_job(args, run_radar_job, run_radar_stream, radar=radar)


def _run_averages(args: Namespace) -> None:
    """Average each vehicle's speed in one segment per hour, and find the fastest."""
    settings = {"segment": args.segment, "fastest_path": args.fastest_output}
    _run_feed_job(args, run_average_speed_job, run_average_speed_stream, **settings)


def _run_ingest(args: Namespace) -> None:
    """Load report lines into a typed table that is divided by hour."""
    _run_feed_job(args, run_ingest, run_ingest_stream)


def _run_query(args: Namespace) -> None:
    """Run a named query and write its result as Parquet."""
    query = named_queries().get(args.name)
    if query is None:
        raise ValueError(f"there is no query named {args.name!r}")
    spark = _get_spark_session()
    require_new_paths(spark, args.output)
    write_table(query(spark, args.data), args.output)


def _list(_args: Namespace) -> None:
    """Show the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_feed_job(
    args: Namespace, batch: Callable, stream: Callable, **settings: object
) -> None:
    settings |= {"quarantine_path": args.quarantine, "line_format": args.line_format}
    if args.checkpoint is None:
        for option in ("until", "max_files_per_trigger", "lateness_seconds"):
            if getattr(args, option, None) is not None:
                raise ValueError(f"--{option.replace('_', '-')} needs --checkpoint")
        batch(_get_spark_session(), args.input, args.output, **settings)
        return
    if args.quarantine is None and not args.strict:
        raise ValueError(
            "a stream needs --quarantine, or --strict to stop at an invalid line"
        )
    if "lateness_seconds" in args:
        settings["lateness_seconds"] = args.lateness_seconds or 0
    run = StreamRun(
        args.checkpoint, args.until or "stopped", args.max_files_per_trigger
    )
    stream(_get_spark_session(), args.input, args.output, run=run, **settings)


def _get_spark_session() -> SparkSession:
    """Return the Spark session as configured by `spark-submit`."""
    return SparkSession.builder.getOrCreate()
