"""Tests that vectorized word tokenization matches a regex reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.batches import iter_chunks
from milepost.llm.words import ALPHANUMERIC, NON_BLANK, Words, build_translation_table
from tests.llm.texts import lowercase_ascii

TEXTS = st.lists(
    st.text("aB1 \n.\x00é😀", max_size=40) | st.text(max_size=20), max_size=6
)


@pytest.mark.parametrize("pattern", [ALPHANUMERIC, NON_BLANK])
@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(pattern, texts):
    words = Words(pa.array(texts, pa.string()), build_translation_table(pattern))
    expected = [re.findall(pattern, lowercase_ascii(text)) for text in texts]
    tokens = words.spelled().to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == sum(expected, [])
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert (
        len(
            np.unique(
                Words(pa.array(variants), build_translation_table(NON_BLANK)).hashes
            )
        )
        == 41
    )


def test_iter_chunks_preserves_rows_and_limits_chunk_size():
    texts = ["a" * 200_000] * 9 + [None, "", "b" * 3_000_000]
    batch = pa.record_batch({"text": texts})
    chunks = list(iter_chunks([batch.slice(0, 0), batch]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert 0 < min(map(len, chunks)) and max(map(len, chunks)) <= 5
