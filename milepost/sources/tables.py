"""Input tables, each stored in the data directory as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.predicates import is_complete

REPORT_COLUMNS = "time BIGINT, vid BIGINT, speed INT, xway BIGINT, lane INT, dir INT, seg INT, pos INT"

SCHEMAS = {
    # The archive of the typed feed. `seq` is the arrival order and `received` the arrival time.
    "position_reports": f"seq BIGINT, {REPORT_COLUMNS}, received BIGINT",
    # The text feed, one row per raw line.
    "report_lines": "seq BIGINT, source_file STRING, line STRING",
    # Audit corrections to archived reports.
    "report_corrections": (
        f"correction_id BIGINT, seq BIGINT, issued BIGINT, kind STRING, {REPORT_COLUMNS}"
    ),
    # The vehicle tag registry.
    "vehicles": "vid BIGINT, plate STRING, vehicle_class STRING, fleet_id BIGINT",
    # One row per mile of carriageway, with its posted speed limit.
    "road_segments": (
        "segment_id BIGINT, xway BIGINT, dir INT, seg INT, speed_limit INT, has_depot BOOLEAN"
    ),
    # Directed links between segments.
    "road_links": (
        "link_id BIGINT, from_segment BIGINT, to_segment BIGINT, length_ft INT, kind STRING"
    ),
    # Variable speed limit changes. A null limit restores the posted one.
    "limit_changes": (
        "change_id BIGINT, time BIGINT, xway BIGINT, dir INT, seg INT, speed_limit INT"
    ),
    # Radar settings. A null `xway` matches all expressways.
    "radar_zones": (
        "zone_id BIGINT, xway BIGINT, dir INT, start_segment INT, end_segment INT, "
        "speed_limit INT, window_seconds BIGINT"
    ),
    # The control room's incident log. A null `end_time` means the incident was never closed.
    "incidents": (
        "incident_id BIGINT, xway BIGINT, dir INT, seg INT, start_time BIGINT, end_time BIGINT, "
        "kind STRING, note STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived reports whose eight fields are all non-null. Duplicates are kept."""
    return read_table(spark, data_dir, "position_reports").filter(is_complete())
