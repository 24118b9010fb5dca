"""DOM node features for main text extraction. All features are language-independent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from milepost.llm.extraction.dom import HINTS, ROLES, Forest

# Sentinel distance for nodes with no matching ancestor.
_MAX_DISTANCE = 99


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with shape (n_features, n_nodes)."""
    groups = (_markup_features, _density_features, _sibling_features, _context_features)
    return np.array(
        [feature for group in groups for feature in group(forest)], np.float32
    )


def _markup_features(forest: Forest) -> Iterator[np.ndarray]:
    yield forest.chars > 0
    yield forest.depth
    yield forest.style > 0
    yield from (forest.has_role(name) for name in ROLES)
    yield from (forest.has_hint(name) for name in HINTS)


def _density_features(forest: Forest) -> Iterator[np.ndarray]:
    """Yield subtree text length and density features for each node and its enclosing block."""
    chars = forest.total(forest.chars)
    safe_chars = np.maximum(chars, 1)
    enclosing_block = forest.parent[_element_indices(forest)]
    for feature in (
        chars,
        chars / (forest.end - np.arange(len(forest))),
        chars / safe_chars[forest.roots][forest.page],
        forest.total(forest.link_chars) / safe_chars,
        forest.total(forest.furniture_chars) / safe_chars,
        forest.total(forest.stops) / safe_chars,
        forest.total(forest.chars * forest.has_role("paragraph")) / safe_chars,
        forest.total(forest.controls),
    ):
        yield feature
        yield feature[enclosing_block]


def _sibling_features(forest: Forest) -> Iterator[np.ndarray]:
    n = len(forest)
    element = _element_indices(forest)
    chars = forest.total(forest.chars)
    is_child = forest.depth > 0
    next_sibling = np.minimum(forest.end, n - 1)
    has_next = is_child & (forest.end < forest.end[forest.parent])
    previous_chars = np.full(n, -1)
    previous_chars[next_sibling[has_next]] = chars[has_next]
    n_siblings = np.bincount(forest.parent, is_child, n)[forest.parent]
    n_paragraphs = np.bincount(forest.parent, forest.has_role("paragraph"), n)[
        forest.parent
    ]
    yield n_siblings[element]
    yield (n_paragraphs / np.maximum(n_siblings, 1))[element]
    yield (chars / np.maximum(chars[forest.parent], 1))[element]
    yield previous_chars[element]
    # Group siblings by style: article blocks share markup, unlike the boilerplate between them.
    styled = forest.nearest(forest.style > 0)[element]
    _, group = np.unique(forest.parent << 32 | forest.style, return_inverse=True)
    yield np.bincount(group)[group][styled]
    yield (
        np.bincount(group, chars * is_child)[group]
        / np.maximum(chars[forest.parent], 1)
    )[styled]
    yield np.where(has_next, chars[next_sibling], -1)[element]


def _context_features(forest: Forest) -> Iterator[np.ndarray]:
    """Yield features for each node's position relative to the page's landmark elements."""
    is_element = forest.chars == 0
    root = forest.roots[forest.page]

    def ancestor_distance(mask: np.ndarray) -> np.ndarray:
        ancestor = forest.nearest(mask & is_element)
        return np.where(
            mask[ancestor], forest.depth - forest.depth[ancestor], _MAX_DISTANCE
        )

    # A content wrapper may be named after a sidebar it also contains, or be one large form.
    has_landmark = forest.total(forest.has_role("title", "main")) > 0
    likely_boilerplate = (
        forest.has_hint("furniture") | forest.has_role("form")
    ) & ~has_landmark
    boilerplate_dist = ancestor_distance(
        forest.has_role("margin") | likely_boilerplate & (forest.depth > 1)
    )
    outside_boilerplate = boilerplate_dist == _MAX_DISTANCE
    yield boilerplate_dist
    yield ancestor_distance(likely_boilerplate)
    yield ancestor_distance(forest.has_role("header") | forest.has_hint("header"))

    prose_chars = (forest.chars - forest.link_chars) * outside_boilerplate
    block_chars = np.bincount(forest.parent[forest.parent], prose_chars, len(forest))
    max_block_chars = np.maximum.reduceat(block_chars, forest.roots)[forest.page]
    is_top_block = (block_chars > 0) & (block_chars == max_block_chars)
    is_title = forest.has_role("title") & (forest.total(prose_chars) > 0)
    for landmark in (
        forest.has_role("article") & outside_boilerplate,
        forest.has_role("main"),
        forest.has_hint("content") & outside_boilerplate,
        is_top_block,
        is_title,
    ):
        in_subtree = forest.total(landmark) > 0
        n_preceding = np.cumsum(landmark) - landmark
        yield ancestor_distance(landmark)
        yield ancestor_distance(in_subtree)
        yield in_subtree[root]
        yield n_preceding > n_preceding[root]
    yield forest.total(prose_chars) / np.maximum(forest.total(prose_chars)[root], 1)
    # The article is usually the lowest common ancestor of the title and the block with most prose.
    contains_both = (forest.total(is_title) > 0) & (forest.total(is_top_block) > 0)
    yield ancestor_distance(contains_both & (forest.total(contains_both) == 1))


def _element_indices(forest: Forest) -> np.ndarray:
    """Return each node's own index, or the parent element's index for text nodes."""
    return np.where(forest.chars > 0, forest.parent, np.arange(len(forest)))
