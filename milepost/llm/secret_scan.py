"""Incremental secret scanning across all document versions, deduplicated by content.

Each text is keyed by its SHA-256 hash, `blob`. The *ledger* is an append-only table of the rule
versions each blob has been scanned with and their findings. It stores offsets, never secret values.
A run scans only the (blob, rule version) pairs missing from the ledger, so new document versions
are scanned only if their content is new, and changing a rule reruns only that rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.batches import iter_chunks
from milepost.llm.corpus import null_to_empty
from milepost.llm.secret_rules import BASE_RULES, FORMAT_RULES, Rule
from milepost.llm.skew import aggregate_by_key
from milepost.sources.scratch import ScratchTable, materialize
from milepost.sources.stored import AppendTable

PLACEHOLDER = "[REDACTED]"

_LEDGER_SCHEMA = (
    "blob BINARY, rules ARRAY<STRING>, "
    "findings ARRAY<STRUCT<rule: STRING, start: BIGINT, end: BIGINT, secret_start: BIGINT>>"
)


class SecretLedger:
    """A scan ledger stored in a directory, together with the active rules.

    The methods take a DataFrame with a `text` column, where null is treated as empty. `path_cols`
    names the columns that identify a text's source, such as a file name and a revision.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("needs at least one rule, and a different kind for each")
        self.entries = AppendTable(spark, folder, _LEDGER_SCHEMA)
        self._rules = {rule.version: rule for rule in rules}

    def scan(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return the `path_cols` columns and `secrets` for each row.

        `secrets` lists each finding's `kind`, `start` and exclusive `end` in code points, sorted
        by start and then by rule order. A span includes its label, if the rule has one. Duplicate
        rows and rows with null paths are included in the output.
        """
        joined = self._update(docs, path_cols).join(
            self._secrets("start"), "blob", "left"
        )
        return joined.select(
            "path.*", F.coalesce("secrets", F.array()).alias("secrets")
        )

    def redact(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return all rows with each secret replaced by `PLACEHOLDER`.

        Overlapping secrets share one placeholder. `n_chars`, if present, is recomputed for
        redacted texts. All other values are unchanged, including null texts.
        """
        manifest = self._update(docs, path_cols)
        # Include the path in the join key, as duplicate texts would skew a join on blob alone.
        join_keys = ("blob", _path_key())
        findings = manifest.join(self._secrets("secret_start"), "blob").select(
            *join_keys, "secrets"
        )
        unique_findings = materialize(
            findings.dropDuplicates(["blob", "holder"]), "tainted"
        )
        keyed_docs = _with_blob_hash(
            docs, path_cols, F.struct("*").alias("document")
        ).select(*join_keys, "document")
        joined = keyed_docs.join(unique_findings, ["blob", "holder"], "left")

        has_secrets = F.isnotnull("secrets")
        document = F.col("document")
        redact_udf = F.arrow_udf(_redact_secrets, "string")
        redacted_text = redact_udf(F.when(has_secrets, document["text"]), "secrets")
        redacted_doc = document.withField("text", F.col("cleaned"))
        if "n_chars" in docs.columns:
            length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
            redacted_doc = redacted_doc.withField("n_chars", length)
        result = F.when(has_secrets, redacted_doc).otherwise(document).alias("document")
        return (
            joined.withColumn("cleaned", redacted_text)
            .select(result)
            .select("document.*")
        )

    def _update(self, docs: DataFrame, path_cols: Sequence[str]) -> DataFrame:
        """Atomically append missing scan results and return each row's `path` and `blob`."""
        texts = _with_blob_hash(docs, path_cols, F.col("text"))
        manifest = materialize(texts.drop("text"), "manifest")
        scanned_rules = F.flatten(F.collect_list("rules")).alias("scanned")
        missing_rules = F.array_except(
            F.lit(list(self._rules)), F.coalesce("scanned", F.array())
        )
        unscanned = (
            manifest.groupBy("blob")
            .agg(F.min(_path_key()).alias("holder"))
            .join(
                self.entries.read().groupBy("blob").agg(scanned_rules), "blob", "left"
            )
            .select("blob", "holder", missing_rules.alias("rules"))
            .filter(F.size("rules") > 0)
        )
        # Materialize so the planner sees when few blobs are pending and avoids shuffling the texts.
        with ScratchTable(unscanned, "unseen") as pending:
            if not pending.isEmpty():
                keyed_texts = texts.select("blob", _path_key(), "text")
                to_scan = keyed_texts.join(pending, ["blob", "holder"]).select(
                    "blob", "rules", "text"
                )
                self.entries.append(
                    _apply_rules(to_scan, self._rules).dropDuplicates(["blob"])
                )
        return manifest

    def _secrets(self, start_col: str) -> DataFrame:
        """Return `blob` and `secrets` for active-rule findings, with spans from `start_col`."""
        rule_position = F.array_position(F.lit(list(self._rules)), F.col("rule")).cast(
            "int"
        )
        kinds = F.lit([rule.kind for rule in self._rules.values()])

        def with_kind(span: Column) -> Column:
            kind = F.element_at(kinds, span["number"]).alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "number", "end")))
        findings = self.entries.read().select("blob", F.inline("findings"))
        active = findings.withColumns(
            {"number": rule_position, "start": F.col(start_col)}
        ).filter("number > 0")
        return aggregate_by_key(
            active, "blob", F.transform(sorted_spans, with_kind).alias("secrets")
        )


def _with_blob_hash(
    docs: DataFrame, path_cols: Sequence[str], content: Column
) -> DataFrame:
    blob_hash = F.unhex(F.sha2(null_to_empty("text"), 256))
    return docs.select(
        F.struct(*path_cols).alias("path"), blob_hash.alias("blob"), content
    )


def _path_key() -> Column:
    """Hash `path` to distinguish paths that contain the same blob."""
    return F.xxhash64("path").alias("holder")


def _apply_rules(df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Scan rows of `blob`, `text` and pending `rules`, and return their ledger entries."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset_fields = dict.fromkeys(["start", "end", "secret_start"], pa.int64())
        finding_type = pa.struct({"rule": pa.string(), **offset_fields})
        for chunk in iter_chunks(batches):
            texts = chunk["text"].fill_null("")
            findings = [[] for _ in range(chunk.num_rows)]
            versions = pc.unique(chunk["rules"].flatten()).to_pylist()
            # Prefilter with one combined regex, since most texts match no rule.
            combined_pattern = "|".join(
                f"(?:{rules[version].pattern})" for version in versions
            )
            for row_idx in np.flatnonzero(
                pc.match_substring_regex(texts, combined_pattern)
            ):
                text = texts[row_idx].as_py()
                for version in chunk["rules"][row_idx].as_py():
                    findings[row_idx] += [
                        (version, *span) for span in rules[version].spans(text)
                    ]
            entries = chunk.select(["blob", "rules"])
            yield entries.append_column(
                "findings", pa.array(findings, pa.list_(finding_type))
            )

    return df.mapInArrow(scan_batches, _LEDGER_SCHEMA)


def _redact_secrets(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    redacted = []
    for text, spans in zip(texts.to_pylist(), secrets.to_pylist()):
        segments, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        redacted.append(text and PLACEHOLDER.join([*segments, text[cursor:]]))
    return pa.array(redacted, texts.type)
