"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quotemill.llm.buffers import (
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from quotemill.llm.columns import text_or_empty
from quotemill.llm.tables import limit_arrow_batches

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and return one row per piece.

    Only documents longer than `capacity` tokens are split, and every piece except the last is full.
    `piece` is the 0-based index, `start` is the token offset within the document, and `ids` holds
    `length` little-endian uint32 values. Null or empty text produces the single token `eos_id`.

    `by_word` caches token ids per word within each task, which is several times faster. The output is
    identical for BPE tokenizers that use an end-of-word suffix, drop whitespace and split on punctuation.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = (_WordEncoder if by_word else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json.value)
        )
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                data, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(
                    data.view(_TOKEN_ID_DTYPE),
                    offsets[1:] // _TOKEN_ID_DTYPE.itemsize,
                    eos_id,
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids,
                    np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize + 1,
                    capacity,
                )

    return docs.select(
        docs["doc_id"].cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_partition, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": from_flat_bytes(
                ids, lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


class _TextEncoder:
    """Encodes texts into a flat byte buffer of token ids and the byte offsets that delimit each text."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return to_flat_bytes(
            pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()],
                pa.large_binary(),
            )
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )


class _WordEncoder(_TextEncoder):
    """Encodes texts using a bounded word cache, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]
        ] = True
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(unique_words)
        cached_ids = pa.array(
            [self._cache[word] for word in unique_words], pa.large_binary()
        )
        data, word_offsets = to_flat_bytes(cached_ids.take(dict_encoded.indices))
        return data, word_offsets[words.offsets.to_numpy()]

    def _learn(self, words: list[str]) -> None:
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        cache_misses = [word for word in words if word not in self._cache]
        alpha_words = [word for word in cache_misses if word.isalpha()]
        batches = (
            alpha_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(alpha_words), _WORDS_PER_CALL)
        )
        self._cache.update(
            zip(alpha_words, chain.from_iterable(map(self._encode_together, batches)))
        )
        self._cache.update(
            (word, self._ids(word).tobytes())
            for word in cache_misses
            if not word.isalpha()
        )

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words in one call, or individually if end-of-word tokens do not match the word count."""
        ids = self._ids(" ".join(words))
        end_offsets = (
            (np.flatnonzero(self._ends_word[ids]) + 1) * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(end_offsets) != len(words):
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *end_offsets], end_offsets)]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before a full stop or comma that follows a-z, greatly reducing the distinct word count."""
    data, offsets = to_flat_bytes(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    spaced = from_flat_bytes(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )
    return spaced.view(pa.string())
