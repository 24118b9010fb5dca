"""Test the physical plan properties needed to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from milepost.catalog import get_reference_sql
from milepost.plans.core.averages import fastest_per_expressway, segment_averages
from milepost.plans.core.exit_lanes import count_exits
from milepost.plans.core.radar import STANDARD_RADAR, list_speeders
from milepost.plans.enforcement.fast_driving import top_vehicles_by_speed
from milepost.plans.enforcement.radars import radar_all_zones
from milepost.plans.enforcement.signs import speeding_against_limit_in_force
from milepost.plans.quality.delivery import late_report_audit
from milepost.plans.quality.tags import find_shared_ids, sensor_bias
from milepost.plans.safety.incidents import incident_speed_impact
from milepost.session import session_settings
from milepost.sources.lines import read_lines, parse_reports_strict
from milepost.sources.tables import read_complete_reports
from tests import worked_example
from tests.compare import assert_matches_sql
from tests.files import add_text_file

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.fixture
def reports(spark, sample_dir):
    return read_complete_reports(spark, sample_dir)


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [
        (count_exits, 1),
        (lambda reports: list_speeders(reports, STANDARD_RADAR), 2),
        (lambda reports: segment_averages(reports, 10), 1),
        (lambda reports: fastest_per_expressway(segment_averages(reports, 10)), 2),
    ],
)
def test_core_plans_scan_once_and_avoid_python_udfs(spark, tmp_path, build, shuffles):
    lines = read_lines(spark, str(add_text_file(tmp_path, worked_example.LINES)))
    plan = get_query_plan(build(parse_reports_strict(lines)))
    assert count_nodes(plan, "Scan") == 1
    assert count_nodes(plan, "Exchange") == shuffles
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(reports):
    plan = get_query_plan(list_speeders(reports, STANDARD_RADAR))
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    for condition in (
        "EqualTo(dir,0)",
        "LessThanOrEqual(seg,12)",
        "GreaterThan(speed,60)",
    ):
        assert condition in pushed_filters
    assert "received" not in re.search("ReadSchema: (.*)", plan)[1]


def test_top_vehicles_apply_partial_limit_before_shuffle(reports):
    assert re.search(
        r"row_number\(\), 3, Partial", get_query_plan(top_vehicles_by_speed(reports))
    )


@pytest.mark.parametrize("build", [find_shared_ids, sensor_bias])
def test_vehicle_windows_are_partitioned_by_slice(reports, build):
    plan = get_query_plan(build(reports))
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert windows and all("slice" in window for window in windows)


def test_road_table_joins_respect_broadcast_threshold(spark, sample_dir):
    plan = get_query_plan(speeding_against_limit_in_force(spark, sample_dir))
    assert count_nodes(plan, "BroadcastHashJoin") == 2
    with session_settings(spark, NO_BROADCASTS):
        assert "Broadcast" not in get_query_plan(
            speeding_against_limit_in_force(spark, sample_dir)
        )


@pytest.mark.parametrize(
    "query",
    [
        speeding_against_limit_in_force,
        radar_all_zones,
        incident_speed_impact,
        late_report_audit,
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(spark, awkward_dir, query):
    with session_settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            query(spark, awkward_dir), get_reference_sql(query), awkward_dir
        )
