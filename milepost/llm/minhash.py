"""Shingling, MinHash signatures and candidate pruning with a sequential Bayesian test.

The test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search", 2012.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from milepost.arguments import require_integer
from milepost.llm.batches import sizes_to_offsets, runs
from milepost.llm.words import (
    HASH_MULTIPLIER,
    NON_BLANK,
    Words,
    build_translation_table,
    mix,
)

_TRANSLATION_TABLE = build_translation_table(NON_BLANK)
# Number of hashes compared between posterior checks.
_BATCH_SIZE = 32


class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. The false negative rate at that threshold is about
    `miss_probability`, split equally between banding and pruning, and is much lower above it.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        miss_probability: float = 1e-6,
        band_width: int = 6,
    ) -> None:
        require_integer("shingle_words", shingle_words, minimum=1)
        require_integer("band_width", band_width, minimum=1)
        require_integer("percent", percent, minimum=1)
        if percent >= 100 or not 0 < miss_probability < 1:
            raise ValueError(
                "percent must be below 100, and miss_probability between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.band_width = band_width
        threshold = percent / 100
        error_budget = miss_probability / 2
        self.n_bands = math.ceil(
            math.log(error_budget) / math.log1p(-(threshold**band_width))
        )
        n_batches = math.ceil(self.n_bands * band_width / _BATCH_SIZE)
        self.n_hashes = n_batches * _BATCH_SIZE
        self._fewest_matches = [
            _fewest_matches(n_compared, threshold, error_budget / n_batches)
            for n_compared in range(_BATCH_SIZE, self.n_hashes + 1, _BATCH_SIZE)
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the set offsets.

        Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter
        than the shingle size produces a single shingle of all its words.
        """
        words = Words(texts, _TRANSLATION_TABLE)
        size = self.shingle_words
        # Zero-pad each text so that short texts still fill a shingle.
        padded_offsets = sizes_to_offsets(words.counts + size)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[runs(padded_offsets[:-1], words.counts)] = words.hashes
        hashes = padded[: len(padded) - size + 1]
        for shift in range(1, size):
            hashes = hashes * HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
        counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
        shingles = mix(hashes[runs(padded_offsets[:-1], counts)])
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, storing one byte of each permutation's minimum."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = shingles.astype(np.uint32)
        multipliers = (
            mix(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.empty((self.n_hashes, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(non_empty), self.n_hashes), np.uint8)
        signatures[non_empty] = mix(minhashes.T.astype(np.uint64)).astype(np.uint8)
        return signatures

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate row index pairs that pass the pruning test for every hash batch."""
        matches = np.zeros(len(pairs), np.int64)
        for batch_index, min_matches in enumerate(self._fewest_matches):
            batch = signatures[
                :, batch_index * _BATCH_SIZE : (batch_index + 1) * _BATCH_SIZE
            ]
            matches += np.einsum(
                "ij->i", (batch[pairs[:, 0]] == batch[pairs[:, 1]]).view(np.uint8)
            )
            is_candidate = matches >= min_matches
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
            if not len(pairs):
                break
        return pairs

    def band_numbers(self, signatures: np.ndarray) -> np.ndarray:
        """Return LSH bucket IDs indexed by (band, signature).

        Within a band, two IDs are equal if and only if the band values are equal.
        """
        banded = np.ascontiguousarray(signatures[:, : self.n_bands * self.band_width])
        bands = banded.view(f"S{self.band_width}").T
        return np.array(
            [np.unique(band, return_inverse=True)[1] for band in bands], np.int32
        )

    def holds(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, given the overlap and set sizes."""
        return 100 * overlap >= self.percent * (size + other_sizes - overlap)


def _fewest_matches(n_compared: int, threshold: float, epsilon: float) -> int:
    """Return the minimum match count with posterior P(similarity >= `threshold`) >= `epsilon`.

    Assumes a uniform prior on similarity. Unrelated signature bytes collide with probability 1/256.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    match_prob = similarity + (1 - similarity) / 256
    matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
        -match_prob
    )
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    tail_prob = posterior[:, similarity >= threshold].sum(axis=1) / posterior.sum(
        axis=1
    )
    return int(np.argmax(tail_prob >= epsilon))
