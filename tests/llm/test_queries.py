"""Tests for the named corpus queries against the sample tables."""

import hashlib
import html
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from milepost.catalog import get_reference_sql
from milepost.llm import queries
from milepost.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.llm.texts import reference_tokenize, normalise_rows


def read_column_by_id(data_dir, table_name, column_name):
    """Return a mapping from row id to the value of the given column."""
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.benchmark_overlap,
        queries.near_duplicate_documents,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


def test_main_texts_match_article_element_contents(spark, sample_dir):
    expected = []
    for page_id, page in read_column_by_id(sample_dir, "pages", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    result_df = queries.page_main_texts(spark, sample_dir).drop("url")
    assert normalise_rows(result_df.collect()) == normalise_rows(expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.98 * len(held_out)


def test_detects_base_license_phrases(spark, sample_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        words = reference_tokenize(text)
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        )
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    actual = queries.document_licenses(spark, sample_dir).collect()
    assert normalise_rows(row[:6] for row in actual) == normalise_rows(expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert {"mit", "apache-2.0"} <= {row.labels for row in actual}


def test_packed_documents_have_expected_pieces_and_sequence_count(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, start // 4096, start, len(piece), checksum))
    actual = queries.packed_documents(spark, sample_dir).collect()
    assert normalise_rows(row[:5] for row in actual) == normalise_rows(expected)
    assert (
        len({row.sequence_id for row in actual})
        < sum(row.length for row in actual) / 4096 + 1
    )
