"""Lag and run detection over each key's ordered rows, exact for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import safe_subtract
from milepost.functions.predicates import all_of
from milepost.operators.copies import deduplicate
from milepost.operators.slices import Slicing

# Sentinel slice number that groups boundary rows with their neighbours from other slices.
_BOUNDARY_GROUP = -1


def previous(name: str) -> Column:
    """Return a column's value in the previous row, or null on a key's first row."""
    return F.col("previous")[name]


def diff_from_previous(name: str) -> Column:
    """Return the change in an integer column since the previous row."""
    return safe_subtract(name, previous(name))


def unchanged(*names: str) -> Column:
    """Check that the columns have the same values as in the previous row."""
    return all_of(F.col(name) == previous(name) for name in names)


def gap_at_most(seconds: int) -> Column:
    """Check that the row is at most `seconds` after the previous row."""
    return diff_from_previous("time") <= seconds


class Timeline:
    """The ordered rows of each key.

    The `keys` and `order_by` columns must be non-null. Rows that match on both are deduplicated,
    keeping the one with the lowest `first_by`. Without `first_by`, an arbitrary row is kept, so
    duplicates must be identical.

    Large keys are split across tasks (see `Slicing`). Each boundary row is replicated into the
    next slice, so every pair of consecutive rows appears in exactly one task. `df` is scanned
    eagerly to find the boundaries and must return the same rows when rescanned. It is shuffled
    once, unless skew from duplicates requires deduplicating it first.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        first_by: str | None = None,
    ) -> None:
        value_cols = [name for name in df.columns if name not in {*keys, *order_by}]
        self._keys = list(keys)
        self._order = list(order_by)
        self._fields = [*order_by, *(name for name in value_cols if name != first_by)]
        self._in_slice = Window.partitionBy(*keys, "slice").orderBy(*order_by)

        slicing = Slicing(df, keys, order_by)
        if slicing.flooded:
            df = deduplicate(df, [*keys, *order_by], first_by)
        slice_offsets = F.when(F.col("on_cut"), F.lit([0, 1])).otherwise(F.lit([0]))
        sliced = slicing.spread(
            slicing.assign(df)
            .withColumn("further", F.explode(slice_offsets))
            .withColumn("slice", F.col("slice") + F.col("further"))
        )
        if first_by is not None:
            by_priority = self._in_slice.orderBy(*order_by, first_by)
            is_duplicate = all_of(
                F.lag(c).over(by_priority).eqNullSafe(F.col(c)) for c in order_by
            )
            sliced = sliced.withColumn("is_copy", is_duplicate).filter(
                ~F.col("is_copy")
            )
        lagged = sliced.withColumn(
            "previous", F.lag(F.struct(*self._fields)).over(self._in_slice)
        )
        self._steps = lagged.filter(
            (F.col("further") == 0) & ~unchanged(*order_by).eqNullSafe(True)
        )

    def steps(self) -> DataFrame:
        """Return every row, with the preceding row in the `previous` struct."""
        return self._steps.select(*self._keys, *self._fields, "previous")

    def marks(self, predicate: Column, **derived: Column) -> DataFrame:
        """Return the rows that match `predicate`, each with the preceding match in `previous`.

        In `predicate` and the `derived` columns, `previous` still refers to the preceding row of
        the unfiltered timeline.
        """
        fields = [*self._fields, *derived]
        record = F.struct(*fields)
        is_last = F.lead(self._order[0]).over(self._in_slice).isNull()
        matches = (
            self._steps.filter(predicate)
            .withColumns(derived)
            .withColumns(
                {"earlier": F.lag(record).over(self._in_slice), "is_last": is_last}
            )
        )
        # The first match in a slice is preceded by the last match in an earlier slice.
        at_boundary = F.col("earlier").isNull() | F.col("is_last")
        window = Window.partitionBy(*self._keys, _slice_group_key(at_boundary)).orderBy(
            *self._order
        )
        previous_match = F.coalesce("earlier", F.lag(record).over(window))
        return matches.select(*self._keys, *fields, previous_match.alias("previous"))

    def runs(
        self,
        continues_run: Column,
        *,
        among: Column | None = None,
        min_rows: int = 1,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per maximal run of at least `min_rows` consecutive rows.

        A row extends the previous row's run if `continues_run` is true. If `among` is given, only
        matching rows belong to runs, and `continues_run` must not be true after an excluded row.
        The result has the keys, the structs `first` and `last`, `n_rows`, and `sum_<name>` and
        `max_<name>` for the columns named in `sums` and `maxima`.
        """
        agg_specs = [(F.sum, "n_rows", F.lit(1))]
        agg_specs += [(F.sum, f"sum_{name}", F.col(name)) for name in sums]
        agg_specs += [(F.max, f"max_{name}", F.col(name)) for name in maxima]

        # Split each slice into partial runs. `piece` 0 continues a run from the previous slice.
        window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        starts_run = ~continues_run.eqNullSafe(True)
        eligible = self._steps if among is None else self._steps.filter(among)
        numbered = eligible.withColumns(
            {
                "piece": F.count_if(starts_run).over(window),
                "row_no": F.row_number().over(window),
            }
        )
        partial_runs = numbered.groupBy(*self._keys, "slice", "piece").agg(
            F.struct(*(F.min_by(f, "row_no").alias(f) for f in self._fields)).alias(
                "first"
            ),
            F.struct(*(F.max_by(f, "row_no").alias(f) for f in self._fields)).alias(
                "last"
            ),
            F.bool_or("on_cut").alias("on_cut"),
            *(agg_func(value).alias(name) for agg_func, name, value in agg_specs),
        )

        # At most two partial runs per slice touch a boundary. Only those are grouped per key.
        at_boundary = (F.col("piece") == 0) | F.col("on_cut")
        group_window = Window.partitionBy(*self._keys, "group").orderBy(
            "slice", "piece"
        )
        has_min_rows = F.col("n_rows") >= min_rows
        return (
            partial_runs.filter(at_boundary | has_min_rows)
            .withColumn("group", _slice_group_key(at_boundary))
            .withColumn("run", F.count_if(F.col("piece") > 0).over(group_window))
            .groupBy(*self._keys, "group", "run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *(agg_func(name).alias(name) for agg_func, name, _ in agg_specs),
            )
            .filter(has_min_rows)
            .drop("group", "run")
        )


def _slice_group_key(at_boundary: Column) -> Column:
    return F.when(at_boundary, _BOUNDARY_GROUP).otherwise(F.col("slice"))
