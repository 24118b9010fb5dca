"""Helpers for building small test inputs and reading small outputs, mostly without Spark."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Sequence
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
}
_arrival_clock = count(int(time.time()) - 100_000)


def make_report(seq: int, time: int | None, **fields: int | None) -> dict:
    """Build an archive row from default values, overridden by `fields`."""
    defaults = dict(
        vid=1, speed=50, xway=0, lane=2, dir=0, seg=10, pos=52800, received=time or 0
    )
    return {"seq": seq, "time": time, **defaults, **fields}


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a flat Spark DDL schema."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame. `schema` is a flat DDL schema or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(folder: Path, **rows_by_table: Iterable[dict | Sequence]) -> str:
    """Write all input tables to `folder`. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            table_path(folder, name),
        )
    return str(folder)


def add_parquet_file(folder: Path, table: str, rows: Iterable[dict | Sequence]) -> Path:
    """Add a Parquet file to `folder` with a later mtime than previously added files."""
    content = pa.BufferOutputStream()
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), content)
    return _add_file_atomically(folder, "parquet", content.getvalue().to_pybytes())


def add_text_file(folder: Path, lines: Iterable[str]) -> Path:
    """Add a text file to `folder` with a later mtime than previously added files."""
    return _add_file_atomically(
        folder, "csv", "".join(f"{line}\n" for line in lines).encode()
    )


def _add_file_atomically(folder: Path, suffix: str, content: bytes) -> Path:
    """Write a hidden file, then rename it, as streaming input files must appear atomically."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(folder.iterdir())):04}.{suffix}"
    temp_file = folder / f"_{name}"
    temp_file.write_bytes(content)
    mtime = next(_arrival_clock)
    os.utime(temp_file, (mtime, mtime))
    return temp_file.rename(folder / name)


def read_output_lines(folder: Path) -> list[str]:
    """Read all CSV files under `folder` as plain text and return their sorted lines."""
    return sorted(
        line for part in folder.rglob("*.csv") for line in part.read_text().splitlines()
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
