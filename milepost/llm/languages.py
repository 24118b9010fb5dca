"""Language identification for multilingual documents, with per-language proportions.

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short
spans, each assumed to be monolingual, and expectation-maximisation (EM) estimates the
maximum-likelihood mixture weights. Languages are then added greedily by descending weight while
each improves the likelihood by more than a penalty. See also Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents", 2014.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    build_list_array,
    map_texts,
    sizes_to_offsets,
    runs,
    build_struct_array,
)
from milepost.llm.counts import count_by_class
from milepost.llm.words import BLANK, build_translation_table, translate_and_concat

UNDETERMINED = "und"

# Digits and ASCII punctuation carry little language signal, so they are mapped to spaces.
_TRANSLATION_TABLE = build_translation_table(r"[a-z\x80-\xFF]")
_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
# N-grams ending in two spaces go to an extra bucket that scores the same for every language.
_IGNORED_BUCKET = 2**_BUCKET_BITS
# At this limit, the model sent to tasks is 128 MiB.
_MAX_LANGUAGES = 256
_SPAN_BYTES = 32
# Fraction of a language's n-grams assumed to come from names, loanwords and quotations.
_SMOOTHING_WEIGHT = 0.01
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 50
_PREDICTION_SCHEMA = (
    "languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>, score DOUBLE"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language log probabilities of each n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(docs_df: DataFrame) -> LanguageModels:
    """Fit n-gram models on rows with non-null `lang` and `text`. Rows are not deduplicated."""
    labelled_df = docs_df.select("lang", "text").dropna()
    lang_rows = (
        labelled_df.select("lang").distinct().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    languages = sorted(row["lang"] for row in lang_rows)
    if not languages:
        return LanguageModels([], np.zeros((0, _IGNORED_BUCKET + 1), np.float32))

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(ngrams, minlength=_IGNORED_BUCKET + 1)
            for ngrams in _hash_ngrams(texts)[0]
        )

    lang_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    counts = count_by_class(
        labelled_df.withColumn("class", lang_index),
        count_ngrams,
        len(languages),
        _IGNORED_BUCKET + 1,
    )
    lang_probs = counts[:, :_IGNORED_BUCKET] / np.maximum(
        counts[:, :_IGNORED_BUCKET].sum(axis=1, keepdims=True), 1
    )
    background_probs = (lang_probs.mean(axis=0) + 1 / _IGNORED_BUCKET) / 2
    log_probs = np.log(
        (1 - _SMOOTHING_WEIGHT) * lang_probs + _SMOOTHING_WEIGHT * background_probs
    )
    return LanguageModels(
        languages, np.pad(log_probs, [(0, 0), (0, 1)]).astype(np.float32)
    )


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, penalty: float = 2.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `languages` per row, based only on its `text`.

    `languages` lists the detected languages and their shares of the text in descending order.
    `lang_pred` is the first, and `score` is its share times its posterior given its assigned spans.
    Each additional language must improve the log likelihood by `penalty` times log(text length).

    Null texts and texts without letters get `und`, score 0 and no languages, as do all texts if
    `models` is empty. Ties are broken by language sort order.
    """
    labels = pa.array(models.languages, pa.string())

    def predict_batch(texts: pa.Array) -> tuple:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if len(labels) and has_letter.any():
            log_likelihoods, n_spans = _span_log_likelihoods(
                texts.filter(has_letter), models
            )
            mixtures = _select_languages(np.exp(log_likelihoods), n_spans, penalty)
            shares[has_letter] = mixtures.T
            scores[has_letter] = mixtures.max(axis=0) * _main_language_posterior(
                log_likelihoods, n_spans, mixtures
            )
        rows, lang_ids = np.nonzero(shares)
        order = np.lexsort((-shares[rows, lang_ids], rows))
        entries = build_struct_array(
            lang=labels.take(lang_ids[order]), share=shares[rows, lang_ids][order]
        )
        return build_list_array(rows, len(texts), entries), np.minimum(scores, 1)

    lang_pred = F.coalesce(F.get("languages", 0)["lang"], F.lit(UNDETERMINED)).alias(
        "lang_pred"
    )
    predictions_df = map_texts(
        docs_df.select("doc_id", "text"), predict_batch, _PREDICTION_SCHEMA
    )
    return predictions_df.select("doc_id", lang_pred, "score", "languages")


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the text offsets."""
    padding, separator = (pa.scalar(text, texts.type) for text in ("   ", ""))
    padded = pc.binary_join_element_wise(padding, pc.utf8_lower(texts), separator)
    data, offsets = translate_and_concat(padded, _TRANSLATION_TABLE)
    windows = np.ndarray(offsets[-1], "<u4", data, strides=(1,)).copy()
    ignored_positions = np.flatnonzero(windows >> 16 == BLANK * 0x101)
    buckets = []
    for order in _NGRAM_ORDERS:
        ngrams = (windows >> 8 * (4 - order)) * np.uint32(
            2_654_435_761
        ) >> 32 - _BUCKET_BITS
        ngrams[ignored_positions] = _IGNORED_BUCKET
        buckets.append(ngrams.astype(np.intp))
    return buckets, offsets


def _span_log_likelihoods(
    texts: pa.Array, models: LanguageModels
) -> tuple[np.ndarray, np.ndarray]:
    """Return log likelihoods indexed by (language, span), and the number of spans per text.

    The log likelihoods are shifted so that each span's maximum is 0.
    """
    buckets, offsets = _hash_ngrams(texts)
    n_spans = np.maximum(np.diff(offsets) // _SPAN_BYTES, 1)
    starts = np.repeat(offsets[:-1], n_spans) + _SPAN_BYTES * runs(
        np.zeros_like(n_spans), n_spans
    )
    span_sums = [
        np.add.reduceat(sum(log_probs.take(ngrams) for ngrams in buckets), starts)
        for log_probs in models.log_probabilities
    ]
    # Each byte appears in several n-grams, so rescale to count it only once.
    log_likelihoods = np.array(span_sums, np.float64) / sum(_NGRAM_ORDERS)
    return log_likelihoods - log_likelihoods.max(axis=0), n_spans


def _select_languages(
    likelihoods: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages by penalised likelihood and return mixture weights by (language, text)."""
    n_languages = len(likelihoods)
    full_mixtures, _ = _fit_mixtures(
        likelihoods, n_spans, np.ones((n_languages, len(n_spans)))
    )
    ranks = np.argsort(np.argsort(-full_mixtures, axis=0, kind="stable"), axis=0)
    best_mixtures = np.zeros_like(full_mixtures)
    best_scores = np.full(len(n_spans), -np.inf)
    active = np.arange(len(n_spans))
    for n_selected in range(1, n_languages + 1):
        initial_weights = (full_mixtures[:, active] + _TOLERANCE) * (
            ranks[:, active] < n_selected
        )
        mixtures, log_likelihood = _fit_mixtures(likelihoods, n_spans, initial_weights)
        scores = log_likelihood - penalty * n_selected * np.log(_SPAN_BYTES * n_spans)
        improved = scores > best_scores[active]
        if not improved.any():
            break
        likelihoods = likelihoods.compress(np.repeat(improved, n_spans), axis=1)
        active = active[improved]
        n_spans = n_spans[improved]
        best_mixtures[:, active], best_scores[active] = (
            mixtures[:, improved],
            scores[improved],
        )
    return best_mixtures


def _fit_mixtures(
    likelihoods: np.ndarray, n_spans: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's mixture weights and log likelihood. Zero weights stay zero."""
    span_offsets = sizes_to_offsets(n_spans)[:-1]
    mixtures = initial_weights / initial_weights.sum(axis=0)
    is_active = np.ones(len(n_spans), bool)
    for _ in range(_MAX_ITERATIONS):
        responsibilities = _responsibilities(likelihoods, n_spans, mixtures)
        updated = np.add.reduceat(responsibilities, span_offsets, axis=1) / n_spans
        delta = np.abs(updated - mixtures).max(axis=0)
        # Stop updating converged texts so their results do not depend on the rest of the batch.
        mixtures[:, is_active] = updated[:, is_active]
        is_active &= delta > _TOLERANCE
        if not is_active.any():
            break
    marginals = (likelihoods * np.repeat(mixtures, n_spans, axis=1)).sum(axis=0)
    return mixtures, np.add.reduceat(np.log(marginals), span_offsets)


def _responsibilities(
    likelihoods: np.ndarray, n_spans: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    joint = likelihoods * np.repeat(mixtures, n_spans, axis=1)
    return joint / joint.sum(axis=0)


def _main_language_posterior(
    log_likelihoods: np.ndarray, n_spans: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Return the posterior of each text's main language, given the spans assigned to it."""
    main_lang = mixtures.argmax(axis=0)
    responsibilities = _responsibilities(np.exp(log_likelihoods), n_spans, mixtures)
    span_weights = responsibilities[
        np.repeat(main_lang, n_spans), np.arange(log_likelihoods.shape[1])
    ]
    evidence = np.add.reduceat(
        log_likelihoods * span_weights, sizes_to_offsets(n_spans)[:-1], axis=1
    )
    odds = np.exp(evidence - evidence.max(axis=0))
    return odds[main_lang, np.arange(len(n_spans))] / odds.sum(axis=0)
