"""Test the generic operators against brute-force implementations, including on skewed keys."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from milepost.operators.asof import as_of_join
from milepost.operators.components import connected_components
from milepost.operators.paths import nearest_origins
from milepost.operators.slices import Slicing, with_row_number
from milepost.operators.spacing import throttle_events
from milepost.operators.timeline import Timeline, previous, gap_at_most
from milepost.session import session_settings
from tests.files import make_df, collect_sorted

EVENT_SCHEMA = "key BIGINT, time BIGINT, value INT"


@pytest.fixture(scope="module")
def histories():
    """Return `(time, value)` pairs by key, with one hot key and one spanning the BIGINT range."""
    rng = Random(1)
    sizes = {0: 1500, 1: 200, 2: 1, **{key: 5 for key in range(3, 30)}}
    by_key = {
        key: sorted(rng.sample(range(-2000, 2000), size)) for key, size in sizes.items()
    }
    by_key[-1] = [-(2**63), 2**63 - 2, 2**63 - 1]
    return {
        key: [(time, rng.randrange(100)) for time in times]
        for key, times in by_key.items()
    }


@pytest.fixture(scope="module")
def events(spark, histories):
    rows = [(key, *event) for key, history in histories.items() for event in history]
    Random(2).shuffle(rows)
    return make_df(spark, rows, EVENT_SCHEMA)


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id AS seq"
    )
    sliced = Slicing(df, ["key"], ["time", "seq"]).assign(df)
    max_slice_size = (
        sliced.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
    )
    assert (
        max_slice_size
        < 60_000 / int(spark.conf.get("spark.sql.shuffle.partitions")) / 2
    )


@pytest.mark.parametrize("n_copies", [3, 3000])
def test_removes_duplicates_and_detects_duplicate_skew(spark, n_copies):
    rows = [(0, time, 10 * time + n, n) for time in range(2000) for n in (1, 0)]
    rows += [(0, 777, 10**6 + n % 1000, 5) for n in range(n_copies)]
    events = make_df(spark, rows, "key BIGINT, time BIGINT, seq BIGINT, value INT")
    assert Slicing(events, ["key"], ["time"]).flooded == (n_copies == 3000)

    steps = Timeline(events, ["key"], ["time"], first_by="seq").steps()
    actual = collect_sorted(
        steps.select("time", "value", previous("time"), previous("value"))
    )
    assert actual == [
        (0, 0, None, None),
        *((time, 0, time - 1, 0) for time in range(1, 2000)),
    ]


def test_row_numbers(events, histories):
    numbered = with_row_number(events, ["key"], ["time"], "n")
    expected = [
        (k, *event, n)
        for k, rows in histories.items()
        for n, event in enumerate(rows, 1)
    ]
    assert collect_sorted(numbered) == sorted(expected)


def with_previous_time(histories, predicate):
    rows = []
    for key, history in sorted(histories.items()):
        times = [time for time, value in history if predicate(value)]
        rows += [(key, time, prev_time) for prev_time, time in pairwise([None, *times])]
    return rows


def test_steps_link_each_row_to_previous_row(events, histories):
    steps = Timeline(events, ["key"], ["time"]).steps()
    actual = collect_sorted(steps.select("key", "time", previous("time")))
    assert actual == with_previous_time(histories, lambda value: True)


@pytest.mark.parametrize("below", [1, 50])
def test_marks_are_linked_across_slices_without_matches(events, histories, below):
    marks = Timeline(events, ["key"], ["time"]).marks(F.col("value") < below)
    actual = collect_sorted(marks.select("key", "time", previous("time")))
    assert actual == with_previous_time(histories, lambda value: value < below)


@pytest.mark.parametrize(
    ("max_gap", "min_value", "min_rows"),
    [(1, 0, 1), (8, 0, 20), (10**6, 0, 2), (8, 10, 1)],
)
def test_runs_are_merged_across_slices(events, histories, max_gap, min_value, min_rows):
    expected = []
    for key, history in histories.items():
        runs = [[]]
        for time, value in history:
            if value < min_value or (runs[-1] and time - runs[-1][-1][0] > max_gap):
                runs.append([])
            if value >= min_value:
                runs[-1].append((time, value))
        for run in filter(lambda run: len(run) >= min_rows, runs):
            times, values = zip(*run)
            expected.append(
                (key, times[0], times[-1], len(run), sum(values), max(values))
            )

    actual = Timeline(events, ["key"], ["time"]).runs(
        gap_at_most(max_gap) & (previous("value") >= min_value),
        among=F.col("value") >= min_value,
        min_rows=min_rows,
        sums=["value"],
        maxima=["value"],
    )
    columns = ("key", "first.time", "last.time", "n_rows", "sum_value", "max_value")
    assert collect_sorted(actual.select(*columns)) == sorted(expected)


@pytest.mark.parametrize("page_entries", [1, 8, 1023])
def test_as_of_join_finds_latest_entry(spark, events, histories, page_entries):
    rng = Random(3)
    probes = [
        (rng.choice([0, 0, 1, 2, 99]), rng.randint(-2100, 2100)) for _ in range(400)
    ]
    probes += [probes[0], (None, 0), (0, None)]

    def get_latest_event(key, time):
        past = [
            event
            for event in histories.get(key, [])
            if time is not None and event[0] <= time
        ]
        return max(past, default=(None, None))

    probes_df = make_df(spark, probes, "key BIGINT, time BIGINT")
    joined = as_of_join(probes_df, events, ["key"], "entry", page_entries=page_entries)
    actual = Counter(
        collect_sorted(joined.select("key", "time", "entry.time", "entry.value"))
    )
    assert actual == Counter((*probe, *get_latest_event(*probe)) for probe in probes)


def test_throttling_keeps_state_across_arrow_batches(spark, events, histories):
    expected = []
    for key, history in sorted(histories.items()):
        for time, value in history:
            if not expected or expected[-1][0] != key or time - expected[-1][1] >= 25:
                expected.append((key, time, value))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted(throttle_events(events, "key", 25)) == expected


@pytest.mark.parametrize("partitions", [1, 6])
def test_connected_components_on_chain_star_and_sparse_graphs(spark, partitions):
    rng = Random(4)
    edges = list(pairwise(rng.sample(range(-150, 150), 300)))
    edges += [(1050, leaf) for leaf in range(1000, 1100) if leaf != 1050]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges += edges[:5]

    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    graph = make_df(spark, edges, "a BIGINT, b BIGINT").repartition(partitions)
    assert collect_sorted(connected_components(graph)) == sorted(labels.items())


def test_shortest_paths_cross_region_boundaries(spark):
    rng = Random(5)
    edges = [(*rng.choices(range(60), k=2), rng.randint(1, 3)) for _ in range(130)]
    origins = [3, 17, 40]

    best = defaultdict(lambda: (10**9, None), {node: (0, node) for node in origins})
    for _ in range(60):
        for source, target, cost in edges:
            if source in best:
                best[target] = min(
                    best[target], (best[source][0] + cost, best[source][1])
                )

    actual = nearest_origins(
        make_df(spark, edges, "source BIGINT, target BIGINT, cost BIGINT").selectExpr(
            "*", "source % 3 AS source_region", "target % 3 AS target_region"
        ),
        make_df(
            spark, [(node, node % 3) for node in origins], "node BIGINT, region BIGINT"
        ),
    )
    assert len(best) < 60
    assert collect_sorted(actual) == sorted(
        (node, *label) for node, label in best.items()
    )
