"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.minhash import SimilarityConfig
from milepost.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from milepost.sources.scratch import ScratchTable, materialize
from tests.llm.texts import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_prose,
    normalise_rows,
)


def shingles(text, size):
    words = lowercase_ascii(text).encode().split()
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size, 0) + bool(words))
    }


def brute_force_groups(rows, size, percent):
    shingle_sets = [shingles(text, size) for _, text in rows]
    group_ids = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    for (doc_id, _), doc_shingles, group_id in zip(rows, shingle_sets, group_ids):
        ids = [
            row[0]
            for row, row_group_id in zip(rows, group_ids)
            if row_group_id == group_id and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def make_duplicate_clusters():
    """Build duplicates, an edit chain, and near-threshold clusters that omit their source text."""
    texts = [generate_prose(seed, 60) for seed in range(20)]
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\t\n"),
        "two words",
        "Two  WORDS",
        "two",
    ]
    for step in range(15):
        texts.append(apply_random_edits(texts[-1] if step else texts[1], 1, step))
    texts += [
        apply_random_edits(generate_prose("crowd", 100), 2, seed) for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_prose("loose", 150), 1 + seed % 5, seed)
        for seed in range(60)
    ]
    texts += [
        f"{generate_prose('passage', 60)} {generate_prose(seed, seed % 12)}"
        for seed in range(100, 140)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size, percent, block_nodes", [(3, 85, 256), (5, 80, 6)])
def test_groups_match_brute_force(spark, size, percent, block_nodes):
    rows = make_duplicate_clusters() + make_edge_case_rows()
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(size, percent), block_nodes
    )
    assert normalise_rows(groups_df.collect()) == normalise_rows(
        brute_force_groups(rows, size, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    rows = [
        (1, make_range_text(0, 102)),
        (2, make_range_text(0, 87)),
        (3, make_range_text(200, 302)),
    ]
    docs_df = documents(spark, [*rows, (4, make_range_text(200, 286))])
    groups_df = near_duplicate_groups(docs_df, SimilarityConfig(3, 85)).select(
        "doc_id", "component_id"
    )
    assert normalise_rows(groups_df.collect()) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose("original", 200)
    docs_df = documents(
        spark,
        [
            (7, text),
            (3, apply_random_edits(text, 1, 0)),
            (None, text),
            *make_edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {(3, apply_random_edits(text, 1, 0)), *make_edge_case_rows()}
    assert normalise_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == normalise_rows(expected)


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Return a callable that reads the physical plans of the scratch tables written so far."""
    original_init = ScratchTable.__init__

    def explain_and_store(table, df, label):
        df.explain()
        original_init(table, df, label)

    monkeypatch.setattr(ScratchTable, "__init__", explain_and_store)
    return lambda: capsys.readouterr().out


def make_near_duplicate_pair(spark):
    text = generate_prose("original", 200)
    return documents(spark, [(1, text), (2, apply_random_edits(text, 1, 0))])


def test_drop_near_duplicates_avoids_broadcast_joins(spark, stored_plans):
    original_conf = spark.conf.getAll
    deduplicated_df = materialize(
        drop_near_duplicates(make_near_duplicate_pair(spark)), "kept"
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [1]
    plans = stored_plans()
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert spark.conf.getAll == original_conf


def test_near_duplicate_groups_avoids_broadcast_joins(spark, stored_plans):
    groups_df = materialize(
        near_duplicate_groups(make_near_duplicate_pair(spark)), "named"
    )
    assert [row.component_id for row in groups_df.collect()] == [1, 1]
    plans = stored_plans()
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_shared, share_surviving", [(160, 1.0), (80, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_shared, share_surviving
):
    similarity = SimilarityConfig(shingle_words=1, percent=80)
    texts = [
        " ".join(f"{k}-{i}" for i in range(n))
        for k in range(500)
        for n in (200, n_shared)
    ]
    signatures = similarity.signatures(*similarity.shingle_sets(pa.array(texts)))
    pairs = np.arange(1000).reshape(-1, 2)
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    jaccard = n_shared / 200
    assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
    assert agreement.var() == pytest.approx(
        jaccard * (1 - jaccard) / similarity.n_hashes, rel=0.25
    )
    assert len(similarity.survivors(signatures, pairs)) == share_surviving * len(pairs)
    if share_surviving:
        bands = similarity.band_numbers(signatures)
        assert (bands[:, 0::2] == bands[:, 1::2]).any(axis=0).all()
