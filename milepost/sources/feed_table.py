"""Tables loaded incrementally from the text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import as_decimal
from milepost.operators.slices import with_row_number
from milepost.sources.lines import LineFormat
from milepost.sources.scratch import materialize
from milepost.sources.stored import AppendTable

_CONTROL_TOTALS = ("n_loaded", "value_checksum", "seq_checksum")
_LEDGER_SCHEMA = (
    "source_file STRING, last_seq BIGINT, n_loaded BIGINT, value_checksum DECIMAL(38), "
    "seq_checksum DECIMAL(38)"
)


class FeedTable(AppendTable):
    """An append-only table of text feed rows that tracks what was loaded from each source file."""

    def files(self) -> DataFrame:
        """Return `last_seq`, `n_loaded` and checksums per source file.

        Each batch is aggregated once into a hidden ledger table, to avoid a full table scan.
        """
        ledger = AppendTable(self.spark, (self.folder / "_ledger").path, _LEDGER_SCHEMA)
        for batch_id in sorted(set(self.numbers()) - set(ledger.numbers())):
            ledger.append(self._summary(self.read_parts([batch_id])), batch_id)
        return (
            ledger.read_parts(ledger.numbers())
            .groupBy("source_file")
            .agg(
                F.max("last_seq").alias("last_seq"),
                *(F.sum(name).alias(name) for name in _CONTROL_TOTALS),
            )
        )

    def append_unseen(self, df: DataFrame, line_format: LineFormat) -> None:
        """Append only the rows that have not been loaded yet.

        New and unchanged files are identified from the ledger. Rows are compared only for changed
        files: parts of a table of lines may arrive out of order, and a text file may grow. Raises
        `ValueError` and appends nothing if a text file's previously loaded lines have changed.
        """
        if self.numbers():
            loaded = self.files().select(
                "source_file", F.struct("last_seq", *_CONTROL_TOTALS).alias("held")
            )
            known_files = materialize(
                self._summary(df).join(loaded, "source_file"), "files"
            )
            changed_files = known_files.filter(
                " OR ".join(f"{name} != held.{name}" for name in _CONTROL_TOTALS)
            )
            incoming = df
            df = df.join(known_files, "source_file", "left_anti")
            if not changed_files.isEmpty():
                candidates = incoming.join(
                    changed_files.select("source_file", "held"), "source_file"
                )
                find_new_rows = (
                    self._added_lines
                    if line_format == "text"
                    else self._unknown_numbers
                )
                df = df.unionByName(find_new_rows(candidates).select(*df.columns))
        self.append(df)

    def _unknown_numbers(self, df: DataFrame) -> DataFrame:
        return df.join(self.read(), ["source_file", "seq"], "left_anti")

    def _added_lines(self, df: DataFrame) -> DataFrame:
        """Find newly appended lines by position, since each run reassigns `seq` for text files."""
        df = with_row_number(
            materialize(df, "grown"), ["source_file"], ["seq"], "position"
        )
        offset = F.col("position") - F.col("held.n_loaded")
        prefix_summary = self._summary(df.filter(offset <= 0), "held")
        if mismatch := prefix_summary.filter(
            "value_checksum != held.value_checksum"
        ).first():
            raise ValueError(
                f"lines of {mismatch.source_file} have changed since they were loaded"
            )
        return df.filter(offset > 0).withColumn("seq", F.col("held.last_seq") + offset)

    def _summary(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        value_cols = [
            name for name in self.schema.names if name not in ("seq", "source_file")
        ]
        return df.groupBy("source_file", *extra_keys).agg(
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n_loaded"),
            F.sum(as_decimal(F.xxhash64(*value_cols))).alias("value_checksum"),
            F.sum(as_decimal(F.xxhash64("seq"))).alias("seq_checksum"),
        )
