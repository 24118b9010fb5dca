"""Document fingerprinting by winnowing, using only native Spark expressions.

Implements Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting", 2003. Each n-gram of `gram` words is hashed, and the minimum of each sliding window
of `window` hashes is kept with its position. Two texts that share a passage of `gram + window - 1`
words therefore share a fingerprint within it, regardless of its position in either text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.llm.corpus import null_to_empty

# Thai, Japanese and Chinese are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# Whitespace and punctuation from the ASCII, Latin-1, General Punctuation and CJK blocks.
_WORD_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\xBF\x{2000}-\x{206F}\x{3000}-\x{303F}"
_WORD = f"[^{_WORD_SEPARATORS}{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"

# The Karp-Rabin hash is a polynomial in _BASE, modulo the largest prime below 2**32.
_BASE = 2_654_435_761
_PRIME = 4_294_967_291
_LAST_POSITION = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinter that keeps about 2 in `window + 1` n-grams.

    Matches shorter than `gram` words are treated as noise.
    """

    gram: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        require_integer("gram", self.gram, minimum=1)
        require_integer("window", self.window, minimum=1)

    def fingerprint(self, text_col: str) -> Column:
        """Return a text's fingerprints in order, each an n-gram's 64-bit `hash` and `position`.

        Positions are in words. Case, punctuation and whitespace are ignored. A text shorter than
        an n-gram or a window has one fingerprint, and a text that is null or has no words has none.
        """
        words = F.regexp_extract_all(F.lower(null_to_empty(text_col)), F.lit(_WORD), 0)
        return _let(F.transform(words, lambda word: F.xxhash64(word)), self._marks)

    def _marks(self, hashes: Column) -> Column:
        def to_fingerprint(rank_key: Column) -> Column:
            position = (_LAST_POSITION - rank_key.bitwiseAND(_LAST_POSITION)).cast(
                "int"
            )
            # Rehash to 64 bits, since the 32-bit selection hash would collide across a corpus.
            hash64 = F.xxhash64(F.slice(hashes, position + 1, self.gram))
            return F.struct(hash64.alias("hash"), position.alias("position"))

        minima = F.array_distinct(_let(self._ranked_grams(hashes), self._window_minima))
        return F.when(
            F.size(hashes) > 0, F.transform(minima, to_fingerprint)
        ).otherwise(F.array())

    def _ranked_grams(self, hashes: Column) -> Column:
        """Pack each n-gram's hash (high bits) and reversed position (low bits) into a rank key.

        Among equal hashes, the rightmost n-gram has the smallest key. The hashes match the rolling
        update `(hash - first * top) * base + next`, but are computed as sums because an array
        expression cannot carry state between elements.
        """
        weights = [pow(_BASE, power, _PRIME) for power in reversed(range(self.gram))]
        # Truncate the word hashes so that an n-gram's weighted sum fits in 63 bits.
        digits = F.transform(
            hashes, lambda h: F.shiftrightunsigned(h, 33 + self.gram.bit_length())
        )
        padding = F.array_repeat(F.lit(0).cast("long"), self.gram - F.size(hashes))

        def build_rank_key(digits: Column, pos: Column) -> Column:
            terms = (
                F.get(digits, pos + offset) * weight
                for offset, weight in enumerate(weights)
            )
            return F.shiftleft(reduce(operator.add, terms) % _PRIME, 31) + (
                _LAST_POSITION - pos
            )

        def build_rank_keys(digits: Column) -> Column:
            positions = F.sequence(F.lit(0), F.size(digits) - self.gram)
            return F.transform(positions, lambda pos: build_rank_key(digits, pos))

        return _let(F.concat(digits, padding), build_rank_keys)

    def _window_minima(self, ngrams: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(ngrams) - self.window + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_min(F.slice(ngrams, start, self.window))
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return each row's `doc_id` and `marks`, the fingerprints of `text`. Duplicates are kept."""
    return docs.select("doc_id", winnowing.fingerprint("text").alias("marks"))


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    winnowing: Winnowing = Winnowing(),
) -> DataFrame:
    """Score the similarity of `text_col` to each of `other_cols`.

    Adds each column's fingerprints as `<column>_marks` and each Jaccard similarity as
    `near_<other>`. Existing columns with those names are replaced.
    """
    fingerprints = {
        f"{c}_marks": winnowing.fingerprint(c) for c in (text_col, *other_cols)
    }
    scores = {
        f"near_{c}": jaccard_similarity(f"{text_col}_marks", f"{c}_marks")
        for c in other_cols
    }
    return df.withColumns(fingerprints).withColumns(scores)


def jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two fingerprint columns' hashes, or 1 if both are empty."""
    hashes = F.col(left_col)["hash"], F.col(right_col)["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes))
    )
    return F.coalesce(similarity, F.lit(1.0))


def digest(col_name: str) -> Column:
    """Return the SHA-256 hex digest of a fingerprint column's hashes and positions."""
    return F.sha2(
        F.to_json(F.array(F.col(col_name)["hash"], F.col(col_name)["position"])), 256
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, making Spark evaluate `value` once rather than per array element."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)
