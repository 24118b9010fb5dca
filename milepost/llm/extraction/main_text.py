"""Main text extraction (boilerplate removal) for HTML pages.

Boosted trees score each DOM node on whether it contains main text. The scores are then decoded
over the DOM tree under two constraints: text inside a dropped block is dropped too, and every
retained block must contain retained text.
"""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.llm.batches import map_texts
from milepost.llm.extraction.boosting import BoostedTrees, fit_trees
from milepost.llm.extraction.dom import Forest
from milepost.llm.extraction.features import node_features


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2000, max_nodes_per_page: int = 400
) -> BoostedTrees:
    """Train an extractor on rows of `html` and `main_text` (the expected blocks, one per line).

    The trees are fitted on a uniform sample sized by `max_pages` and `max_nodes_per_page`. Rows
    with a null in either column are skipped.
    """
    require_integer("max_pages", max_pages, minimum=1)
    require_integer("max_nodes_per_page", max_nodes_per_page, minimum=1)
    valid_df = labelled_df.select("html", "main_text").dropna()
    sample = (
        valid_df.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).toArrow()
    )
    if not sample.num_rows:
        raise ValueError("there is no labelled page to learn from")
    rng = np.random.default_rng(0)
    features = []
    labels = []
    for batch in sample.combine_chunks().to_batches(max_chunksize=100):
        forest = Forest(batch["html"].to_pylist())
        main_blocks = [
            set(text.split("\n")) - {""} for text in batch["main_text"].to_pylist()
        ]
        is_main = [
            text in main_blocks[page] for page, text in zip(forest.page, forest.text)
        ]
        n_nodes = np.bincount(forest.page)[forest.page]
        is_sampled = rng.random(len(forest)) * n_nodes < max_nodes_per_page
        features.append(node_features(forest)[:, is_sampled])
        labels.append(forest.total(is_main)[is_sampled] > 0)
    return fit_trees(np.concatenate(features, axis=1), np.concatenate(labels))


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url` and `text` without a shuffle.

    `text` contains the retained blocks in document order, one per line, with character references
    decoded and whitespace collapsed. A single `<br>` becomes a space, and two end a block. `text`
    is empty if `html` is null or has no article. Duplicate rows are preserved.
    """

    def extract_batch(htmls: pa.Array) -> tuple:
        return (main_texts(htmls.to_pylist(), model),)

    return map_texts(
        pages_df.select("page_id", "url", "html"),
        extract_batch,
        "text STRING",
        column="html",
    )


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a small batch."""
    forest = Forest(pages)
    is_main = decode(forest, model.log_odds(node_features(forest))) & (forest.chars > 0)
    bounds = pairwise([*forest.roots, len(forest)])
    return [
        "\n".join(compress(forest.text[start:end], is_main[start:end]))
        for start, end in bounds
    ]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node selection as a boolean mask.

    Every selected node must have a selected parent, and every selected element a selected child.
    """
    parents = forest.parent.tolist()
    is_text = (forest.chars > 0).tolist()
    score = log_odds.tolist()
    gain = [0.0] * len(score)
    best_score = [-np.inf] * len(score)
    best_child = [-1] * len(score)
    # Children come after their parents, so iterating in reverse scores the tree bottom-up.
    for node in reversed(range(len(score))):
        if not is_text[node]:
            score[node] += gain[node] or best_score[node]
        if (parent := parents[node]) != node:
            gain[parent] += max(score[node], 0.0)
            if score[node] >= best_score[parent]:
                best_score[parent], best_child[parent] = score[node], node
    is_best = np.array(best_child)[forest.parent] == np.arange(len(forest))
    is_dropped = ~((np.array(score) > 0) | is_best)
    return ~is_dropped[forest.nearest(is_dropped)]
