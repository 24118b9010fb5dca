"""The text form of a report: `time,vid,speed,xway,lane,dir,seg,pos`.

A line is valid if, less one trailing carriage return, its first eight fields are optionally
signed ASCII digits, the time fitting 64 bits and the others 32. Further fields are ignored.
Nothing is trimmed or unquoted.

Spark's CSV reader cannot enforce this: it skips blank lines, unquotes fields and overlooks
faults in columns that a query does not use. All expressions here read a column named `line`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.road import REPORT_FIELDS

SEPARATOR = ","
FIELD_TYPES = {name: "bigint" if name == "time" else "int" for name in REPORT_FIELDS}

# In Java regexes, `\d` matches ASCII digits only.
_INTEGER = r"[+-]?\d++"
# Nine digits always fit in 32 bits, so most lines can be validated without a cast.
_SHORT_INTEGER = r"\d{1,9}+"
_SHORT_TIME = r"\d{1,18}+"


def _has_fields(time_pattern: str, other_pattern: str) -> Column:
    patterns = [
        time_pattern if name == "time" else other_pattern for name in REPORT_FIELDS
    ]
    return F.col("line").rlike(rf"\A{SEPARATOR.join(patterns)}(?:{SEPARATOR}|\r?\z)")


def field_value(name: str) -> Column:
    """Extract one field of a valid line. Cheaper than a full split when checking a few fields."""
    return F.expr(f"{_field_sql(name)} AS {name}")


def _field_sql(name: str) -> str:
    prefix_sql = (
        f"substring_index(line, '{SEPARATOR}', {REPORT_FIELDS.index(name) + 1})"
    )
    return f"try_cast(substring_index({prefix_sql}, '{SEPARATOR}', -1) AS {FIELD_TYPES[name]})"


def split_fields(text: Column | str = "line") -> Column:
    """Split a line into its eight raw fields, followed by the rest of the line, if any."""
    return F.split(text, SEPARATOR, len(REPORT_FIELDS) + 1)


def typed_fields(fields_column: str) -> list[Column]:
    """Cast all eight fields of a valid line, given the column holding its `split_fields` array."""
    return [
        F.expr(f"try_cast(get({fields_column}, {index}) AS {field_type}) AS {name}")
        for index, (name, field_type) in enumerate(FIELD_TYPES.items())
    ]


def is_valid_line() -> Column:
    """Check whether all eight fields of the line can be parsed."""
    casts_ok = F.expr(
        " AND ".join(f"{_field_sql(name)} IS NOT NULL" for name in REPORT_FIELDS)
    )
    return _has_fields(_SHORT_TIME, _SHORT_INTEGER) | (
        _has_fields(_INTEGER, _INTEGER) & casts_ok
    )


def line_fault() -> Column:
    """Return a line's validation error as a struct of `reason` and `field_no`, or null if valid.

    `blank` and `too_few_fields` are checked first. Otherwise the first invalid field is reported
    as `not_integer` or `overflow`. Field numbers are 1-based.
    """

    def make_error(reason: str, field_no: int | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(field_no).cast("int").alias("field_no")
        )

    text = F.regexp_replace("line", r"\r\z", "")
    fields = split_fields(text)
    error = F.when(text == "", make_error("blank"))
    error = error.when(
        F.size(fields) < len(REPORT_FIELDS), make_error("too_few_fields")
    )
    for index, field_type in enumerate(FIELD_TYPES.values()):
        field = F.get(fields, index)
        error = error.when(
            ~field.rlike(rf"\A{_INTEGER}\z"), make_error("not_integer", index + 1)
        )
        error = error.when(
            field.try_cast(field_type).isNull(), make_error("overflow", index + 1)
        )
    return error


def report_as_line() -> Column:
    """Serialize a complete report as a text line, without a line ending."""
    return F.concat_ws(
        SEPARATOR, *(F.col(n).cast("string") for n in REPORT_FIELDS)
    ).alias("line")
