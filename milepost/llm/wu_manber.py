"""Multi-pattern search over word sequences.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994, with words as the
alphabet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.batches import runs
from milepost.llm.words import HASH_MULTIPLIER, Words

# The search is vectorized across cursors, each scanning a range of this many words.
_LANE = 64


class WuManber:
    """Matcher for distinct patterns, each made of `length` words separated by single spaces."""

    def __init__(self, patterns: pa.Array, length: int, table: bytes) -> None:
        self.length = length
        self._patterns = patterns.cast(pa.large_string())
        self._block = min(3, (length + 1) // 2)
        # Keep the shift table sparse, so nearly every block of a text allows the maximum shift.
        self._bits = min((32 * len(patterns)).bit_length(), 26)
        words = Words(patterns, table)
        starts = words.offsets[:-1]

        max_shift = length - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(words, starts + length - 1 - shift)] = shift
        keys = self._keys(words, starts + length - 1)
        self._by_key = np.argsort(keys)
        self._sorted_keys = keys[self._by_key]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match, including overlaps."""
        ends = self.stops(words)
        ends = ends[words.rows[ends] == words.rows[ends - self.length + 1]]
        keys = self._keys(words, ends)
        lows = np.searchsorted(self._sorted_keys, keys, "left")
        sizes = np.searchsorted(self._sorted_keys, keys, "right") - lows
        starts = np.repeat(ends - self.length + 1, sizes)
        ids = self._by_key[runs(lows, sizes)]
        tokens = [words.spelled(starts + offset) for offset in range(self.length)]
        candidates = pc.binary_join_element_wise(
            *tokens, pa.scalar(" ", pa.large_string())
        )
        is_match = pc.equal(candidates, self._patterns.take(ids)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], ids[is_match]

    def stops(self, words: Words) -> np.ndarray:
        """Return the word indices with a zero shift, where a match could end."""
        cursors = np.arange(self.length - 1, len(words), _LANE)
        limits = np.minimum(cursors + _LANE, len(words))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Return the hash table slots of the blocks ending at the given word indices."""
        hashes = words.hashes[ends]
        for offset in range(1, self._block):
            hashes = hashes * HASH_MULTIPLIER + words.hashes[ends - offset]
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _keys(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys: the suffix slot selects a bucket and the prefix slot filters it."""
        prefixes = self._slots(words, ends - self.length + self._block)
        return self._slots(words, ends) << self._bits | prefixes
