"""Tokenize documents and split them into pieces that each fit in a sequence."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from milepost.arguments import require_integer
from milepost.llm.batches import iter_chunks

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
# These limits keep each worker's word cache to about 50 MB.
_MAX_WORDS = 340_000
_MAX_WORD_BYTES = 40
_PROBE_TEXT = "The Quick,  brown fox's DEN.\n\tIsn't it 12.5 km; Über-weit?! x: y"


def token_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    tokenizer_file: str | None = None,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize `text` and return `doc_id`, `piece`, `start`, `length` and `ids` for each piece.

    `eos_token_id` is appended to every document, so a null or empty text yields one token. Only
    documents longer than `capacity` are split, into full pieces and a remainder. `ids` holds
    little-endian unsigned 32-bit integers. Duplicate rows produce duplicate pieces.

    `tokenizer_file` is read on the driver, not on the executors. It defaults to
    `word_bpe_49k.json` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    require_integer("capacity", capacity, minimum=1)
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    # Workers cache broadcast values across tasks, so an encoder stored in one is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )
    eos_bytes = struct.pack("<I", eos_token_id)
    piece_bytes = capacity * ID_BYTES

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Tokenizer.from_str(broadcast.value["definition"])
            )
        for chunk in iter_chunks(batches):
            encoded = broadcast.value["encoder"].encode(chunk["text"].fill_null(""))
            row_indices, piece_indices, pieces = [], [], []
            for row_idx, ids in enumerate(encoded):
                ids += eos_bytes
                for piece_idx, start in enumerate(range(0, len(ids), piece_bytes)):
                    row_indices.append(row_idx)
                    piece_indices.append(piece_idx)
                    pieces.append(ids[start : start + piece_bytes])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices).cast(pa.int64()),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": [piece_idx * capacity for piece_idx in piece_indices],
                    "length": [len(ids) // ID_BYTES for ids in pieces],
                    "ids": pieces,
                }
            )

    return docs.select("doc_id", "text").mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


class Encoder:
    """Tokenizer wrapper that caches token ids per word.

    Caching is several times faster and gives the same ids if the tokenizer ignores case and
    whitespace and splits punctuation from words. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = _WordIdCache(tokenizer)
        # Added tokens and combining accents are case-sensitive, so they need full-text encoding.
        added = [
            re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._delicate = "|".join(
            [r"[\x{300}-\x{36F}]", *(f"(?i:{token})" for token in added)]
        )
        self.by_word = self._word_by_word(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self.by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        needs_fallback = pc.match_substring_regex(texts, self._delicate)
        encoded = self._word_by_word(pc.if_else(needs_fallback, "", texts))
        for row_idx in pc.indices_nonzero(needs_fallback).to_pylist():
            encoded[row_idx] = self._whole(texts[row_idx].as_py())
        return encoded

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(texts), "([a-z])([.,;:!?])", r"\1 \2"
        )
        encoded = normalized.cast(pa.large_binary()).to_pylist()
        return [
            b"".join(map(self._words.__getitem__, text.split())) for text in encoded
        ]


class _WordIdCache(dict):
    """Cache of packed ids by word. Evicts the newer half when full, as common words come early."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = _pack_ids([token.id for token in self._model.tokenize(word.decode())])
        else:
            ids = _pack_ids(
                self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            )
        if len(word) <= _MAX_WORD_BYTES:
            if len(self) >= _MAX_WORDS:
                oldest_entries = list(islice(self.items(), _MAX_WORDS // 2))
                self.clear()
                self.update(oldest_entries)
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
