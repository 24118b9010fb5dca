"""Tests that pieces match the tokenizer's ids and are all packed with little padding."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.packing.configurations import (
    plan_sequences,
    round_solution,
    solve_relaxation,
)
from milepost.llm.packing.pieces import Encoder, token_pieces
from milepost.llm.packing.sequences import pack
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    normalise_rows,
)

FRAGMENTS = [*"aJIΣİé .,!'s1\n\x1c\xa0̌̇가", "<|endoftext|>", "<|ENDOFTEXT|>"]


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = load_tokenizer(request.param)
    encoder = Encoder(tokenizer)
    assert encoder.by_word == request.param.startswith("word")
    return tokenizer, encoder


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=30)
)
def test_word_cache_preserves_token_ids(tokenizer_and_encoder, text):
    tokenizer, encoder = tokenizer_and_encoder
    ids = np.frombuffer(encoder.encode(pa.array([text]))[0], "<u4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def collect_checked_sequences(packed_rows, capacity):
    """Group rows by sequence, asserting that they are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_splits_only_oversized_documents_and_packs_each_piece_once(spark):
    rows = [*make_edge_case_rows(), *((n, "a " * n) for n in (62, 63, 64, 127, 128))]
    rows += [(n, generate_prose(n, n % 25, "de")) for n in range(200, 400)]
    tokenizer, expected = load_tokenizer("word_bpe_49k.json"), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        expected += [
            (doc_id, n, 64 * n, len(piece), piece) for n, piece in enumerate(pieces)
        ]
    packed_rows = pack(token_pieces(documents(spark, rows), 64), 64).collect()
    actual = [(*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows]
    assert normalise_rows(actual) == normalise_rows(expected)
    assert (
        len(collect_checked_sequences(packed_rows, 64))
        <= 1.005 * sum(row[3] for row in expected) / 64
    )


def test_packs_skewed_length_distribution(spark):
    rows = [(n, 3 if n % 10 else 7) for n in range(3000)]
    packed_rows = pack(table(spark, rows, "id BIGINT, length INT"), 10).collect()
    assert normalise_rows(row[:2] for row in packed_rows) == normalise_rows(rows)
    assert sorted(collect_checked_sequences(packed_rows, 10)) == list(
        range(300 + 2400 // 3)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(token_pieces(documents(spark, []))).collect() == []
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            plan_sequences({length: 1}, 10)


@settings(deadline=None, max_examples=30)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**11), max_size=6
    )
)
def test_plan_matches_length_histogram(histogram):
    planned_counts = Counter()
    for configuration, copies in plan_sequences(histogram, 30).items():
        assert sum(configuration) <= 30 and copies > 0
        for length in configuration:
            planned_counts[length] += copies
    assert planned_counts == histogram


def test_linear_program_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    demand = np.bincount(list(histogram), list(histogram.values()), 1001).astype(int)
    lp_solution = solve_relaxation(demand, np.arange(1001) / 1000 * (demand > 0))
    assert round_solution({}, demand).total() == 1100
    assert sum(lp_solution.values()) == pytest.approx(900)
    assert plan_sequences(histogram, 1000).total() == 900


def test_plan_uses_fewer_sequences_than_best_fit_for_medium_lengths():
    lengths = random.Random(0).choices(range(60, 128), k=20_000)
    greedy_plan = round_solution({}, np.bincount(lengths, minlength=257))
    assert plan_sequences(Counter(lengths), 256).total() < 0.96 * greedy_plan.total()
