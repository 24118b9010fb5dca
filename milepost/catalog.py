"""Catalog of named queries: every public function that takes `(spark, data_dir)`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("milepost.plans", "milepost.streaming", "milepost.models")


def named_queries() -> dict[str, Query]:
    """Discover all named queries and return them by name, in module order."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                if _is_query(member) and member.__module__ == module.name:
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result.

    The SQL is stored in `<query>.sql` next to the query's module and reads views named after the
    input tables. It is written for clarity rather than scale, and the tests validate the query
    against it. Approximate queries and models have no reference SQL.
    """
    return read_sql(query.__module__.rpartition(".")[0], query.__name__)


def read_sql(package: str, name: str) -> str | None:
    """Read a package's `<name>.sql` with the input definitions prepended; None if it is missing."""
    sql_file = files(package) / f"{name}.sql"
    if not sql_file.is_file():
        return None
    inputs_sql = (files("milepost.sources") / "checked_inputs.sql").read_text()
    return f"{inputs_sql}SELECT * FROM (\n{sql_file.read_text()})"
