"""Normalization of manually entered labels, such as vehicle classes and incident types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))
