"""Tests for identifying languages and their proportions in unseen text."""

import pytest

from milepost.llm.languages import fit_languages, identify_languages
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    normalise_rows,
)

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (generate_prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    return fit_languages(
        table(
            spark, [*rows, (None, "xx"), (generate_prose(0, 50), None)], LABELLED_SCHEMA
        )
    )


def collect_language_predictions(spark, models, texts):
    predictions_df = identify_languages(documents(spark, enumerate(texts)), models)
    return sorted(predictions_df.collect(), key=lambda row: row.doc_id)


def test_detects_single_language_in_monolingual_text(spark, models):
    cases = [(lang, n) for lang in SYLLABLES for n in (5, 30, 3000)]
    texts = [generate_prose("unseen", n, lang) for lang, n in cases]
    for input_texts in (texts, [f"{text.upper()} 12345 !!!" for text in texts]):
        for row, (lang, _) in zip(
            collect_language_predictions(spark, models, input_texts), cases, strict=True
        ):
            assert (row.lang_pred, dict(row.languages)) == (lang, {lang: 1.0})
            assert row.score > 0.9


def test_estimates_proportions_in_multilingual_text(spark, models):
    mixtures = [
        {"de": 300, "fr": 100},
        {"en": 50, "ru": 200, "fr": 120},
        {"en": 900, "de": 30},
    ]
    doc_segments = [
        {lang: generate_prose("mix", n, lang) for lang, n in mixture.items()}
        for mixture in mixtures
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments]
    for row, segments, text in zip(
        collect_language_predictions(spark, models, texts), doc_segments, texts
    ):
        proportions = {
            lang: len(segment.encode()) / len(text.encode())
            for lang, segment in segments.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert (
            row.lang_pred
            == row.languages[0].lang
            == max(proportions, key=proportions.get)
        )
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_penalty_controls_secondary_language_detection(spark, models):
    docs_df = documents(
        spark, [(1, f"{generate_prose(1, 500)} {generate_prose(1, 12, 'de')}")]
    )
    counts = [
        len(identify_languages(docs_df, models, penalty).first().languages)
        for penalty in (2, 200)
    ]
    assert counts == [2, 1]


def test_handles_edge_case_rows(spark, models):
    rows = [*make_edge_case_rows(), (1, "12 + ½ € 😀")]
    predictions = identify_languages(documents(spark, rows), models).collect()
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert normalise_rows(
        (r.doc_id, r.lang_pred in SYLLABLES) for r in predictions
    ) == normalise_rows(has_letters)
    assert {r.lang_pred for r in predictions if not r.languages} == {"und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_empty_training_set_and_empty_input(spark, models):
    empty_models = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert normalise_rows(
        collect_language_predictions(spark, empty_models, ["text"])
    ) == [(0, "und", 0.0, ())]
    assert collect_language_predictions(spark, models, []) == []
