"""License notice detection using an exact set-containment join of text blocks and templates.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased, and a
*token* is a word bigram. A *block* is a sliding window twice as long as the longest template, with
50% overlap, so any passage up to that template's length is fully contained in some block.

The join uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008. Tokens are sorted by ascending corpus frequency, and two sets can reach the
overlap threshold only if their prefixes intersect. The filters produce no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.llm.batches import build_list_array, map_texts, build_struct_array
from milepost.llm.license_templates import NOTICES, PHRASES, Template
from milepost.llm.words import ALPHANUMERIC, Words, build_translation_table
from milepost.sources.scratch import materialize

_TRANSLATION_TABLE = build_translation_table(ALPHANUMERIC)
_TEMPLATE_SCHEMA = "template INT, label STRING, phrase BOOLEAN, wording ARRAY<INT>, wanted ARRAY<INT>, need INT"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    percent: int = 80,
) -> DataFrame:
    """Scan `text` for license notices and return `doc_id`, `n_words` and `matches` for each row.

    A block matches a template if it contains at least `percent` percent of the template's distinct
    tokens. Phrases require all tokens and are then verified exactly, with one match per occurrence.
    `matches` is a sorted array of `start` (zero-based word index), `label`, `phrase` and
    `containment` structs. Null texts have zero words. Duplicate rows are preserved.
    """
    require_integer("percent", percent, minimum=1)
    template_words = [
        re.findall(ALPHANUMERIC, t.text.encode().lower().decode()) for t in templates
    ]
    if percent > 100 or min(map(len, template_words), default=0) < 2:
        raise ValueError(
            "needs a percent of at most 100, and templates of two words or more"
        )
    tokens = sorted({pair for words in template_words for pair in pairwise(words)})
    tokenized_df = _locate_tokens(docs_df.select("doc_id", "text"), tokens)
    tokenized_df = materialize(
        tokenized_df.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    occurrences_df = tokenized_df.select("row", F.inline("marks"))

    frequencies = dict(occurrences_df.groupBy("token").count().collect())
    ids_by_frequency = sorted(
        range(len(tokens)), key=lambda token_id: frequencies.get(token_id, 0)
    )
    ranks = {tokens[token_id]: rank for rank, token_id in enumerate(ids_by_frequency)}
    template_rows = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        token_seq = [ranks[pair] for pair in pairwise(words)]
        token_set = sorted(set(token_seq))
        min_overlap = (
            len(token_set) if template.phrase else -(-percent * len(token_set) // 100)
        )
        template_rows.append(
            (
                template_id,
                template.label,
                template.phrase,
                token_seq,
                token_set,
                min_overlap,
            )
        )

    stride = max(map(len, template_words))
    ranked_df = occurrences_df.withColumn(
        "token", F.get(F.lit([ranks[pair] for pair in tokens]), "token")
    )
    templates_df = docs_df.sparkSession.createDataFrame(template_rows, _TEMPLATE_SCHEMA)
    matches_df = _aggregate_matches(
        _containment_join(_blocks(ranked_df, stride), templates_df)
    )
    matches_col = F.coalesce("matches", F.array()).alias("matches")
    return tokenized_df.join(matches_df, "row", "left").select(
        "doc_id", "n_words", matches_col
    )


def _locate_tokens(docs_df: DataFrame, tokens: list[tuple[str, str]]) -> DataFrame:
    """Find the positions of template tokens in each text. Other tokens cannot affect overlap."""
    vocabulary = sorted({word for pair in tokens for word in pair})
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    token_codes = np.array(
        [word_to_id[a] * len(vocabulary) + word_to_id[b] for a, b in tokens]
    )
    vocab_array = pa.array(vocabulary, pa.large_string())

    def tokenize_batch(texts: pa.Array) -> tuple:
        words = Words(texts, _TRANSLATION_TABLE)
        word_ids = (
            pc.index_in(words.spelled(), vocab_array)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (np.diff(words.rows) == 0)
        )
        bigrams = word_ids[positions] * len(vocab_array) + word_ids[positions + 1]
        is_token = np.isin(bigrams, token_codes)
        rows = words.rows[positions[is_token]]
        token_ids = np.searchsorted(token_codes, bigrams[is_token])
        occurrences = build_struct_array(
            at=positions[is_token] - words.offsets[rows], token=token_ids
        )
        return words.counts, build_list_array(rows, len(texts), occurrences)

    return map_texts(
        docs_df,
        tokenize_batch,
        "n_words BIGINT, marks ARRAY<STRUCT<at: BIGINT, token: INT>>",
    )


def _blocks(occurrences_df: DataFrame, stride: int) -> DataFrame:
    """Group token occurrences into overlapping blocks, omitting empty blocks.

    `marks` lists the block's occurrences, and `held` lists its distinct tokens, rarest first.
    """
    block_id = F.floor(F.col("at") / stride)
    return (
        occurrences_df.withColumn(
            "block", F.explode(F.sequence(F.greatest(block_id - 1, F.lit(0)), block_id))
        )
        .repartition("row", "block")
        .groupBy("row", "block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "token"))).alias("marks"))
        .withColumn("held", F.sort_array(F.array_distinct("marks.token")))
    )


def _containment_join(blocks_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the block-template pairs whose `overlap` meets the template's threshold (`need`)."""
    block_size = F.size("held")
    template_size = F.size("wanted")
    min_overlap = F.col("need")
    prefix = F.slice("wanted", 1, template_size - min_overlap + 1)
    index_df = templates_df.select(
        "template", "need", F.posexplode(prefix).alias("j", "token")
    )
    probes_df = blocks_df.select("*", F.posexplode("held").alias("i", "token"))
    size_filter = block_size >= min_overlap
    prefix_filter = F.col("i") <= block_size - min_overlap
    # Positional filter: only tokens after the last shared prefix token can add to the overlap.
    max_overlap = (
        F.col("n_met")
        + F.least(block_size - F.col("i"), template_size - F.col("j"))
        - 1
    )
    return (
        probes_df.join(F.broadcast(index_df), "token")
        .filter(size_filter & prefix_filter)
        .groupBy("row", "block", "template", "marks", "held")
        .agg(F.count("*").alias("n_met"), F.max("i").alias("i"), F.max("j").alias("j"))
        .join(F.broadcast(templates_df), "template")
        .filter(max_overlap >= min_overlap)
        .withColumn("overlap", F.size(F.array_intersect("held", "wanted")))
        .filter(F.col("overlap") >= min_overlap)
    )


def _aggregate_matches(joined_df: DataFrame) -> DataFrame:
    """Collect each row's `matches`, deduplicated across blocks by template and start position."""

    def phrase_matches_at(start: Column) -> Column:
        def build_occurrence(token: Column, offset: Column) -> Column:
            return F.struct((start + offset).alias("at"), token.alias("token"))

        return (
            F.size(F.array_except(F.transform("wording", build_occurrence), "marks"))
            == 0
        )

    shared_tokens = F.filter("marks", lambda x: F.array_contains("wanted", x["token"]))
    phrase_starts = F.filter("marks.at", phrase_matches_at)
    starts = F.when(F.col("phrase"), phrase_starts).otherwise(
        F.slice(shared_tokens["at"], 1, 1)
    )
    match = F.struct("start", "label", "phrase", "containment")
    return (
        joined_df.withColumn("start", F.explode(starts))
        .groupBy("row", "start", "template", "label", "phrase")
        .agg(F.max(F.col("overlap") / F.size("wanted")).alias("containment"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
