"""Property tests: core plans match a time-ordered Python reference under any partitioning."""

from collections import defaultdict, namedtuple

from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.plans.core.averages import (
    fastest_per_expressway,
    select_published_columns,
    segment_averages,
)
from milepost.plans.core.exit_lanes import count_exits
from milepost.plans.core.radar import Radar, list_speeders
from tests.files import make_df, make_report, collect_sorted

Report = namedtuple("Report", "time vid speed xway lane dir seg")

feeds = st.lists(
    st.builds(
        Report,
        time=st.sampled_from([-3601, -1, 0, 1, 59, 60, 3599, 3600]),
        vid=st.integers(-1, 4),
        speed=st.sampled_from([61, 60, 75, -3, 0]),
        xway=st.integers(0, 1),
        lane=st.sampled_from([4, 2]),
        dir=st.sampled_from([0, 0, 1]),
        seg=st.sampled_from([10, 10, 9, 12, 13]),
    ),
    min_size=30,
    max_size=60,
)
partition_counts = st.integers(1, 5)
property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def make_repartitioned_reports(spark, feed, num_partitions):
    rows = [make_report(seq, **row._asdict()) for seq, row in enumerate(feed)]
    return make_df(spark, rows, "position_reports").repartition(
        num_partitions, "speed", "vid"
    )


def windows(reports, window_seconds, key):
    """Group reports by tumbling window and key, ordering each group by time and then arrival."""
    grouped = defaultdict(list)
    for row in sorted(reports, key=lambda row: row.time):
        grouped[row.time // window_seconds, getattr(row, key)].append(row)
    return grouped.values()


@property_test_settings
@given(feeds, partition_counts)
def test_exit_counts_match_reference(spark, feed, num_partitions):
    hourly_groups = windows((row for row in feed if row.lane == 4), 3600, "xway")
    expected = [(rows[0].time, rows[0].xway, 4, len(rows)) for rows in hourly_groups]
    assert collect_sorted(
        count_exits(make_repartitioned_reports(spark, feed, num_partitions))
    ) == sorted(expected)


@property_test_settings
@given(feeds, partition_counts, st.sampled_from([1, 60, 7000]))
def test_speeder_lists_match_reference(spark, feed, num_partitions, window_seconds):
    hits = [
        row for row in feed if row.dir == 0 and 10 <= row.seg <= 12 and row.speed > 60
    ]
    expected = [
        (
            rows[0].time,
            rows[0].xway,
            len(rows),
            f"[{' - '.join(str(row.vid) for row in rows)}]",
        )
        for rows in windows(hits, window_seconds, "xway")
    ]
    result = list_speeders(
        make_repartitioned_reports(spark, feed, num_partitions),
        Radar(60, 10, 12, window_seconds),
    )
    assert collect_sorted(result) == sorted(expected)


@property_test_settings
@given(feeds, partition_counts)
def test_averages_and_fastest_vehicles_match_reference(spark, feed, num_partitions):
    averages = [
        rows[0]._replace(speed=int(sum(row.speed for row in rows) / len(rows)))
        for rows in windows((row for row in feed if row.seg == 10), 3600, "vid")
    ]
    fastest = [
        min(group, key=lambda row: (-row.speed, row.time, row.vid))
        for group in windows(averages, 3600, "xway")
    ]
    averages_df = segment_averages(
        make_repartitioned_reports(spark, feed, num_partitions), 10
    )
    for result, expected in (
        (averages_df, averages),
        (fastest_per_expressway(averages_df), fastest),
    ):
        expected_rows = sorted((row.vid, row.xway, row.speed) for row in expected)
        assert collect_sorted(select_published_columns(result)) == expected_rows
