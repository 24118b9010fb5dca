"""Tests that benchmark contamination matches agree with a brute-force n-gram search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.decontamination import drop_contaminated, find_contamination
from milepost.llm.words import ALPHANUMERIC, Words, build_translation_table
from milepost.llm.wu_manber import WuManber
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_prose,
    table,
    normalise_rows,
)

ALPHABET = build_translation_table(ALPHANUMERIC)
QUESTION = generate_prose("question", 25).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:18])),
    (3, "Brief item"),
    (4, "x"),
    (5, "..."),
    (6, None),
    (None, generate_prose("anonymous", 12)),
    (7, "la " * 11),
]
ROWS = [
    (
        1,
        f"{generate_prose(1, 70)} {' '.join(QUESTION).upper()} {generate_prose(2, 70)}",
    ),
    (2, "--".join(QUESTION[:10])),
    (3, " ".join(QUESTION[:9])),
    (4, " ".join(QUESTION[9:18])),
    (5, "a brief\nITEM, brief item; brief items"),
    (6, generate_prose("anonymous", 12)),
    (7, "la " * 200),
    *make_edge_case_rows(),
]


def benchmark(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


def brute_force_contamination(text):
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, reference_tokenize(item)) for item_id, item in ITEMS
    ):
        size = min(len(item), 10)
        ngrams = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                matched_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 500])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, ITEMS), 10, shard_bytes
    )
    rows = [
        (
            *row[:3],
            sorted({pos for span in row.spans for pos in range(*span)}),
            row["items"],
        )
        for row in result_df.collect()
    ]
    assert normalise_rows(rows) == normalise_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark(spark, ITEMS))
    expected = [row for row in ROWS if not brute_force_contamination(row[1])[1]]
    assert clean_df.columns == docs_df.columns
    assert normalise_rows(
        clean_df.select("doc_id", "text").collect()
    ) == normalise_rows(expected)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert normalise_rows(result_df.collect()) == [(1, 2, 0, (), ())]


@settings(deadline=None)
@given(st.data(), st.integers(1, 7), st.lists(st.text("ab", max_size=150), max_size=3))
def test_wu_manber_finds_all_occurrences(data, length, texts):
    pattern_strategy = st.text("abc", min_size=length, max_size=length)
    patterns = data.draw(
        st.lists(pattern_strategy, min_size=1, max_size=4, unique=True)
    )
    matcher = WuManber(pa.array(map(" ".join, patterns)), length, ALPHABET)
    words = Words(pa.array(map(" ".join, texts), pa.string()), ALPHABET)
    expected = {
        (offset + pos, pattern_id)
        for offset, text in zip(words.offsets, texts)
        for pattern_id, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text.startswith(pattern, pos)
    }
    assert sorted(zip(*matcher.search(words))) == sorted(expected)


def test_shift_table_skips_most_positions_in_clean_text():
    ngrams = [
        " ".join(reference_tokenize(generate_prose(seed, 10))) for seed in range(200)
    ]
    words = Words(pa.array([generate_prose("clean", 20_000)]), ALPHABET)
    assert len(WuManber(pa.array(ngrams), 10, ALPHABET).stops(words)) < 200
