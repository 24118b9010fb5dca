"""Benchmark decontamination of training documents by n-gram overlap.

Texts are tokenized into words: sequences of letters, digits and non-ASCII characters, with ASCII
letters lowercased. A *window* is an n-gram of `window_words` words from a benchmark item, or the
whole item if it is shorter. Spark generates the windows, and each task runs a Wu-Manber search
for them over its own partition, so document text is never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.llm.batches import build_list_array, map_texts, build_struct_array
from milepost.llm.corpus import document_key, null_to_empty
from milepost.llm.words import ALPHANUMERIC, Words, build_translation_table
from milepost.llm.wu_manber import WuManber
from milepost.sources.scratch import materialize

_TRANSLATION_TABLE = build_translation_table(ALPHANUMERIC)
_MATCH_SCHEMA = "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, items ARRAY<STRING>"
_SHARD_BYTES = 2**25


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `items` for each (`doc_id`, `text`) row.

    `spans` holds sorted, half-open ranges of 0-based word indices covering every window match,
    and `n_hit` counts the words in them. `items` holds the distinct `item_id` values of the
    matched windows as sorted strings; an item with a null id still matches but is not listed.
    Null text has no words. Duplicate documents get the same result, and duplicate items are
    counted once.

    Each task receives at most about `shard_bytes` of windows. A larger benchmark is processed in
    multiple passes, with the same result except that spans may then be adjacent or overlap.
    """
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    shards = _build_shards(benchmark, window_words, shard_bytes)
    matches = map_texts(texts, next(shards).search, _MATCH_SCHEMA)
    if shard_matches := [_find_shard_matches(texts, shard) for shard in shards]:
        columns = ("spans", "items")
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in columns
        )
        extra_matches = (
            reduce(DataFrame.union, shard_matches).groupBy("key").agg(*agg_exprs)
        )
        merged = {
            name: F.coalesce(F.array_union(name, f"more_{name}"), name)
            for name in columns
        }
        matches = matches.join(extra_matches, "key", "left").withColumns(merged)
    matches = matches.withColumns(
        {"spans": F.sort_array("spans"), "items": F.sort_array("items")}
    )
    return matches.select(
        "doc_id", "n_words", _covered_length("spans").alias("n_hit"), "spans", "items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return the rows that match no window, unchanged, including null texts and duplicates."""
    texts = docs.select(document_key().alias("key"), "text")
    matches = [
        _find_shard_matches(texts, shard)
        for shard in _build_shards(benchmark, window_words, shard_bytes)
    ]
    contaminated_keys = materialize(
        reduce(DataFrame.union, matches).select("key"), "contaminated"
    )
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("document.*")


class _Shard:
    """A shard of windows, with one matcher per length so short items do not slow down the rest."""

    def __init__(self, windows: pa.Table) -> None:
        self._searches = []
        for length in pc.unique(windows["length"]).to_pylist():
            length_group = windows.filter(pc.field("length") == length)
            matcher = WuManber(
                length_group["window"].combine_chunks(), length, _TRANSLATION_TABLE
            )
            self._searches.append((matcher, length_group["items"].combine_chunks()))

    def search(self, texts: pa.Array) -> tuple:
        words = Words(texts, _TRANSLATION_TABLE)
        items = [set() for _ in range(len(texts))]
        # Pad each text by one position so that spans in adjacent texts do not merge.
        offsets = words.offsets + np.arange(len(texts) + 1)
        deltas = np.zeros(offsets[-1], np.int32)
        for matcher, item_lists in self._searches:
            starts, patterns = matcher.search(words)
            rows = words.rows[starts]
            deltas[starts + rows] += 1
            deltas[starts + rows + matcher.length] -= 1
            rows, patterns = np.divmod(
                np.unique(rows * len(item_lists) + patterns), len(item_lists)
            )
            for row, item_ids in zip(rows, item_lists.take(patterns).to_pylist()):
                items[row].update(item_ids)
        bounds = np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False))
        rows = np.searchsorted(offsets, bounds[0::2], "right") - 1
        spans = build_struct_array(
            start=bounds[0::2] - offsets[rows], end=bounds[1::2] - offsets[rows]
        )
        return (
            words.counts,
            build_list_array(rows, len(texts), spans),
            list(map(list, items)),
        )


def _build_shards(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[_Shard]:
    """Hash-partition the benchmark's windows into one or more shards of up to ~`shard_bytes`."""
    require_integer("window_words", window_words, minimum=1)
    require_integer("shard_bytes", shard_bytes, minimum=1)
    lowercased = F.translate(
        null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC), 0)
    length = F.least(F.size("words"), F.lit(window_words))
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size("words") - length),
        lambda start: F.concat_ws(
            " ", *(F.get("words", start + i) for i in range(window_words))
        ),
    )
    windows = materialize(
        benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
        .filter(F.size("words") > 0)
        .select("item_id", length.alias("length"), F.explode(ngrams).alias("window"))
        .distinct(),
        "windows",
    )
    row_bytes = F.octet_length(F.concat_ws(" ", "window", "item_id"))
    n_shards = math.ceil((windows.agg(F.sum(row_bytes)).first()[0] or 1) / shard_bytes)
    for shard_id in range(n_shards):
        shard = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards)) == shard_id
        )
        grouped = shard.groupBy("length", "window").agg(
            F.collect_list("item_id").alias("items")
        )
        yield _Shard(grouped.toArrow())


def _find_shard_matches(texts: DataFrame, shard: _Shard) -> DataFrame:
    """Return one row of `key`, `spans` and `items` per document that matches the shard."""
    matches = map_texts(texts, shard.search, _MATCH_SCHEMA).filter(F.size("spans") > 0)
    return materialize(matches.select("key", "spans", "items").distinct(), "hits")


def _covered_length(spans: str) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        count = acc["count"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(count.alias("count"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("count"), zero.alias("end")), merge_span
    )["count"]
