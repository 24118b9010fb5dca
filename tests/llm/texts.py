"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.files import make_arrow_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ly ing".split(),
    "de": "sch ung ein ber keit ich au tz pf ü ö ß ver".split(),
    "fr": "eau oi que é è ç ment ier eux ai elle ou".split(),
    "ru": "ст но то на ен ов ни ра во ко щи".split(),
}

# Names that the operators use for their intermediate and output columns.
COLLIDING_NAMES = (
    "key row node group bucket band class rank slice length offset piece blob path origin secrets "
    "document spans items marks n_words content score good payload page sequence_id kept n"
).split()


def generate_prose(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed}:{lang}")
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        if not words or words[-1].endswith("."):
            word = word.title()
        words.append(word + rng.choice([*",.", *[""] * 9]))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, duplicates, reused ids, extremes and Unicode."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "?!"),
        (9005, "x"),
        (None, None),
        (None, generate_prose("no id", 30)),
        (9006, generate_prose("twice", 30)),
        (9006, generate_prose("twice", 30)),
        (9007, generate_prose("one id", 30)),
        (9007, generate_prose("two texts", 30)),
        (-(2**63), "İSTANBUL ΟΔΟΣ K J̌ é 😀 a\x00b\x1fc\xa0d e 日本語"),
        (2**63 - 1, "y" * 30_000),
        (9008, generate_prose("long", 30_000)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    arrow_table = make_arrow_table(rows, schema)
    for name in COLLIDING_NAMES:
        if name not in arrow_table.column_names:
            arrow_table = arrow_table.append_column(
                name, pa.array(["unrelated"] * len(arrow_table), pa.string())
            )
    return spark.createDataFrame(arrow_table).repartition(
        3, F.xxhash64(*arrow_table.column_names)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows using `table`."""
    return table(spark, rows, "doc_id BIGINT, text STRING")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def normalise_rows(rows: Iterable) -> list:
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted((_normalise_value(tuple(row)) for row in rows), key=repr)


def _normalise_value(value: object) -> object:
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalise_value, value))
    return value
