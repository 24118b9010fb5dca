"""Tests that fingerprints match reference winnowing and meet its detection guarantee."""

import re

import pytest
from pyspark.sql import functions as F

from milepost.llm.winnowing import (
    Winnowing,
    compare_texts,
    digest,
    fingerprint_documents,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    normalise_rows,
)


def rolling_hashes(word_hashes, ngram_size, base=2_654_435_761, prime=4_294_967_291):
    digits = [value % 2**64 >> 33 + ngram_size.bit_length() for value in word_hashes]
    digits += [0] * (ngram_size - len(digits))
    value = 0
    for pos, digit in enumerate(digits):
        outgoing_term = (
            digits[pos - ngram_size] * pow(base, ngram_size - 1, prime)
            if pos >= ngram_size
            else 0
        )
        value = ((value - outgoing_term) * base + digit) % prime
        if pos >= ngram_size - 1:
            yield value


def reference_winnow(hashes, window):
    windows = (
        range(pos, pos + window) for pos in range(max(len(hashes) - window, 0) + 1)
    )
    clipped_windows = (
        [pos for pos in positions if pos < len(hashes)] for positions in windows
    )
    return sorted(
        {
            min(reversed(positions), key=hashes.__getitem__)
            for positions in clipped_windows
        }
    )


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (2, 4), (20, 3)])
def test_positions_are_the_rightmost_minima_of_rolling_hashes(spark, gram, window):
    texts = [generate_prose(n, n) for n in (1, 4, 5, 12, 13, 300)] + [
        "la " * 40,
        "a b " * 30,
    ]
    rows = [
        (n, " ".join(re.findall(r"\w+", text.lower()))) for n, text in enumerate(texts)
    ]
    hashes_col = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    expected = [
        (doc_id, reference_winnow(list(rolling_hashes(word_hashes, gram)), window))
        for doc_id, word_hashes in documents(spark, rows)
        .select("doc_id", hashes_col)
        .collect()
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, enumerate(texts)), Winnowing(gram, window)
    )
    assert normalise_rows(
        fingerprints_df.select("doc_id", "marks.position").collect()
    ) == normalise_rows(expected)


def test_detects_and_locates_shared_twelve_word_passages(spark):
    rows = [
        (
            f"{generate_prose(n, 7)} {passage} {generate_prose(n, 9, 'de')}",
            f"{generate_prose(n, 20, 'fr')} {passage}",
        )
        for n, passage in enumerate(
            generate_prose(seed, 12) for seed in range(100, 200)
        )
    ]
    for row in compare_texts(
        table(spark, rows, "a STRING, b STRING"), "a", ["b"]
    ).collect():
        positions_a, positions_b = dict(row.a_marks), dict(row.b_marks)
        assert {
            positions_b[fp] - positions_a[fp]
            for fp in positions_a.keys() & positions_b.keys()
        } == {13}
        assert 0 < row.near_b < 1


def test_similarity_ignores_case_punctuation_and_whitespace(spark):
    text = generate_prose("same", 100, "fr")
    rows = [
        (1, text, text.upper().replace(" ", " — ")),
        (2, text, generate_prose("other", 100, "fr")),
        (3, None, ""),
        (4, None, text),
        (5, "ああいいううええおおかかきき", "ああいいう、うええおおかかきき。"),
    ]
    compared_df = compare_texts(
        table(spark, rows, "id INT, a STRING, b STRING"), "a", ["b"]
    )
    result_df = compared_df.select(
        "id", "near_b", digest("a_marks") == digest("b_marks")
    )
    expected = [(n, float(n % 2), n % 2 == 1) for n in range(1, 6)]
    assert normalise_rows(result_df.collect()) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprints_df = fingerprint_documents(documents(spark, make_edge_case_rows()))
    has_word = [
        (doc_id, bool(re.search(r"\w", text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert normalise_rows(
        fingerprints_df.select("doc_id", F.size("marks") > 0).collect()
    ) == normalise_rows(has_word)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    docs_df = spark.range(3).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    fingerprint_documents(docs_df).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
