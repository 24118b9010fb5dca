"""Vectorized tokenization and word hashing that avoids allocating an object per word."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from milepost.llm.batches import sizes_to_offsets, runs

# Token patterns. Both treat every non-ASCII character as part of a word, so they work on UTF-8
# bytes as well as on characters. ALPHANUMERIC expects A-Z to be lowercased already.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_BLANK = r"[^\x20\x09-\x0D]+"

# Odd multiplier for combining hashes into the hash of a sequence.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BLANK = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_translation_table(word_pattern: str, *, fold_case: bool = True) -> bytes:
    """Build a table that optionally lowercases A-Z and maps non-word bytes to spaces."""
    all_bytes = bytes(range(256)).lower() if fold_case else bytes(range(256))
    pattern = re.compile(word_pattern.encode())
    return bytes(byte if pattern.match(bytes([byte])) else BLANK for byte in all_bytes)


def translate_and_concat(
    texts: pa.Array, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of the translated texts, each followed by a space, and their offsets.

    The buffer is padded with eight more spaces, so a 64-bit read is safe at any offset in a text.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded, b" " * 8]).translate(table)
    return np.frombuffer(data, np.uint8), sizes_to_offsets(
        np.fromiter(map(len, encoded), int) + 1
    )


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words from `offsets[t]` up to
    but excluding `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        self.data, text_offsets = translate_and_concat(texts, table)
        self._edges = np.flatnonzero(np.diff(self.data != BLANK, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        if (long_ids := np.flatnonzero(lengths > 8)).size:
            n_tail = (lengths[long_ids] - 1) // 8
            word_ids = np.repeat(long_ids, n_tail)
            offsets = 8 * runs(np.ones_like(long_ids), n_tail)
            tail_chunks = uint64_view[self.starts[word_ids] + offsets]
            tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
            tail_hashes = mix(tail_chunks + offsets.astype(np.uint64) * HASH_MULTIPLIER)
            hashes[long_ids] += np.add.reduceat(
                tail_hashes, sizes_to_offsets(n_tail)[:-1]
            )
        return mix(hashes + lengths.astype(np.uint64))

    def spelled(self, indices: np.ndarray | None = None) -> pa.LargeStringArray:
        """Return the words at `indices` as strings, or all words by default."""
        boundaries = pa.py_buffer(np.append(self._edges, len(self.data)))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges), boundaries, pa.py_buffer(self.data)
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )
