"""Generate a small synthetic dataset that is dense with edge cases.

It includes negative times, gaps and speeds exactly on the thresholds, a few crowded positions, an
ID shared by many vehicles, and late, duplicate, malformed and incomplete rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

from milepost.road import REPORT_FIELDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
POOLED_ID = 7

# Synthetic lines, deliberately malformed for the tests.
BAD_LINES = [
    "",
    "\r",
    "time,vid,speed,xway,lane,dir,seg,pos",
    "1,2,3,0,4,0,10",
    "1, 2,3,0,4,0,10,9",
    "1,2,3,0,4,0,10,9 ",
    "1,2,3,0,4,0,10,9\t",
    "1,2,3.5,0,4,0,10,9",
    "1,,3,0,4,0,10,9",
    "1,-,3,0,4,0,10,9",
    "1,+-2,3,0,4,0,10,9",
    '1,"2",3,0,4,0,10,9',
    "1,2,3,0,4,0,10,x",
    "1,2,1e2,0,4,0,10,9",
    "1,2147483648,3,0,4,0,10,9",
    "1,2,3,0,4,0,10,-2147483649",
    "9223372036854775808,2,3,0,4,0,10,9",
    "1,99999999999,x,0,4,0,10,9",
    "1,\u0663,3,0,4,0,10,9",
    "\ufeff1,2,3,0,4,0,10,9",
    ",,,,,,,",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all input tables, keyed by table name."""
    random = Random(seed)
    generators = [_generate_drive] * 90 + [_generate_stop] * 40
    archive = _simulate_delivery(
        random, [row for generate in generators for row in generate(random)]
    )
    segment_keys = [
        (xway, direction, seg)
        for xway in (0, 1, 40)
        for direction in (0, 1)
        for seg in range(7, 36)
    ]
    segments = [
        (
            900 - index,
            *key,
            random.choice([None, 45, 60, 60, 75]),
            random.random() < 0.03,
        )
        for index, key in enumerate(segment_keys)
    ]
    return {
        "position_reports": archive,
        "report_lines": _generate_lines(random, archive),
        "report_corrections": _generate_corrections(random, archive),
        "vehicles": _generate_vehicles(random),
        "road_segments": segments,
        "road_links": _links(random, [segment[0] for segment in segments]),
        "limit_changes": _generate_limit_changes(random),
        "radar_zones": _generate_zones(),
        "incidents": _generate_incidents(random),
    }


def _random_time(random: Random) -> int:
    return random.choice(
        [-3600, -1800, 0, 3600, 3600, 7200, 14400]
    ) + 30 * random.randint(-20, 5)


def _generate_drive(random: Random) -> Iterator[dict]:
    """Yield reports for one vehicle or convoy, with random stops, reversals and reporting gaps."""
    vids = [
        random.choice([POOLED_ID, random.randint(-2, 25)])
        for _ in range(random.randint(1, 3))
    ]
    spacing = random.choice([0, 100, 150, 151])
    time = _random_time(random)
    xway = random.choice([0, 0, 1, 99])
    direction = random.choice([0, 0, 0, 1, 2])
    pos = random.choice([47000, 52800, 63360])
    lane = 0
    step_feet = 2640
    for _ in range(random.randint(3, 30)):
        speed = random.choice([0, 20, 39, 40, 60, 61, 75, 76, 90, 90])
        for index, vid in enumerate(vids):
            values = (
                time,
                vid,
                speed,
                xway,
                lane,
                direction,
                pos // 5280,
                pos - index * spacing,
            )
            yield dict(zip(REPORT_FIELDS, values))
        if random.random() < 0.2:
            step_feet = random.choice(
                [0, 0, -900, 2640, 2641, 4000, 6600, 6601, 11880, 11881]
            )
        time += random.choice([30] * 24 + [0, 1, 60, 60, 61, 120, 121, 600, 900])
        pos += -step_feet if direction == 1 else step_feet
        lane = random.choice([lane or 2] * 12 + [0, 1, 3, 4, 4])


def _generate_stop(random: Random) -> Iterator[dict]:
    """Yield reports for a vehicle stopped at a crowded position, often across an hour boundary."""
    vid = random.randint(20, 30)
    pos = random.choice([50000, 50001])
    time = random.choice([0, 3600]) + 30 * random.randint(-8, 3)
    for _ in range(random.randint(3, 8)):
        yield dict(
            zip(REPORT_FIELDS, (time, vid, random.choice([0, 55]), 0, 2, 0, 9, pos))
        )
        time += random.choice([0, 1, 30, 30, 30, 60, 60, 61])


def _simulate_delivery(random: Random, reports: list[dict]) -> list[dict]:
    """Build archive rows from the reports, injecting corruption, delays, resends and duplicates."""
    sent = []
    for report in reports:
        if random.random() < 0.05:
            report[random.choice([*REPORT_FIELDS, "speed", "speed", "speed"])] = None
        elif random.random() < 0.02:
            report[random.choice(REPORT_FIELDS[1:])] = random.choice(
                [INT_MIN, INT_MAX, -1, -3]
            )
        sent.append(report)
        if random.random() < 0.06:
            sent.append(report | random.choice([{}, {"speed": 77}, {"speed": None}]))
    delays = [0] * 12 + [-5, 60, 900, 4000, 9000]
    received = [
        row | {"received": (row["time"] or 0) + random.choice(delays)} for row in sent
    ]
    received.sort(key=lambda row: (row["received"], random.random()))
    numbered = [
        row | {"seq": 10**10 * (index - 50)} for index, row in enumerate(received)
    ]
    return [row for row in numbered for _ in range(random.choice([1] * 18 + [2, 3]))]


def _generate_lines(random: Random, archive: list[dict]) -> list[tuple]:
    def format_field(value: int | None) -> str:
        return (
            ""
            if value is None
            else format(value, random.choice(["d"] * 20 + ["+d", "025d"]))
        )

    lines = []
    for row in archive:
        values = row | random.choice([{}, {}, {"speed": 88}])
        suffix = random.choice([""] * 8 + ["\r", ",", ",extra,\u00f8\r"])
        lines.append(
            ",".join(format_field(values[name]) for name in REPORT_FIELDS) + suffix
        )
    for line in BAD_LINES:
        lines.insert(random.randrange(len(lines)), line)
    files = ["big.csv"] * 40 + [
        "Big.csv",
        "big.csv ",
        *(f"a b/{n}%.csv" for n in range(60)),
    ]
    return [
        (3 * index - 20, random.choice(files), line) for index, line in enumerate(lines)
    ]


def _generate_corrections(random: Random, archive: list[dict]) -> list[dict]:
    target_seqs = [row["seq"] for row in random.sample(archive, 120)] + [1, 2, 3, 4]
    corrections = [
        random.choice(archive)
        | {
            "correction_id": correction_id,
            "seq": random.choice(target_seqs),
            "issued": random.choice([-1, 5, 5, 9]),
            "kind": random.choice(
                ["upsert", "upsert", "upsert", "delete", "Delete", "note"]
            ),
        }
        for correction_id in range(300)
    ]
    return corrections + corrections[:20]


def _generate_vehicles(random: Random) -> list[tuple]:
    classes = ["car", " Car ", "TRUCK", "bus", "van\t", "", "  ", None, "unknown"]
    fleets = [None, 1, 2]
    # The licence plates are synthetic.
    return [
        (
            vid,
            random.choice([None, f"T-{vid}"]),
            random.choice(classes),
            random.choice(fleets),
        )
        for vid in range(0, 32)
        if vid % 6
    ]


def _links(random: Random, ids: list[int]) -> list[tuple]:
    edges = [
        *zip(ids, ids[1:]),
        *((random.choice(ids), random.choice(ids)) for _ in range(90)),
    ]
    edges += [(ids[0], ids[0]), (ids[5], 1), (1, ids[9]), *edges[:5]]
    lengths = [5280] * 12 + [None, 0, -5, 1, INT_MAX]
    return [(n, *edge, random.choice(lengths), "ramp") for n, edge in enumerate(edges)]


def _generate_limit_changes(random: Random) -> list[tuple]:
    changes = [
        (n, _random_time(random), random.choice([0, 99]), 0, random.randint(9, 12))
        + (random.choice([None, 39, 60, 90]),)
        for n in range(300)
    ]
    return changes + changes[:10]


def _generate_zones() -> list[tuple]:
    return [
        (1, 0, 0, 10, 12, 60, 1800),
        (2, 0, 0, 10, 12, 60, 1800),
        (3, None, 0, INT_MIN, INT_MAX, 75, 45),
        (4, None, 1, 12, 9, 0, 60),
        (5, 1, None, 0, 99, 60, 60),
        (6, None, 0, 0, 99, 60, 0),
        (7, None, 0, 0, 99, 60, -60),
        (8, None, 0, 0, 99, None, None),
        (9, None, 1, -3, -2, -10, 1),
        (10, 99, 2, 5, 500, 39, 2**40),
    ]


def _generate_incidents(random: Random) -> list[tuple]:
    incidents = []
    for incident_id in range(60):
        start = _random_time(random)
        duration = random.choice([None, -300, 0, 30, 150, 600, 600])
        direction = random.choice([0, 0, 1, 2, None])
        seg = random.choice([*range(8, 15), None, INT_MAX])
        kind = random.choice(["crash", "debris", None, " False_Alarm ", "false_alarm"])
        end = None if duration is None else start + duration
        incidents.append(
            (incident_id, random.choice([0, 1]), direction, seg, start, end, kind, None)
        )
    return incidents
