"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., 2020), and lossless decoding.

BPE keeps a priority queue of candidate merges between adjacent pieces and applies the best one until
the queue is empty. Here a candidate is dropped if a hash of the seed, document, position and merged
piece falls below the dropout rate. Segmentations therefore vary across seeds and across occurrences
of a word, but a retried task produces identical ids, which a random generator would not guarantee.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, size, xxhash64

from quotemill.llm.buffers import to_flat_bytes, lengths_to_offsets, mix64, iter_slices
from quotemill.llm.columns import text_or_empty, with_struct_fields
from quotemill.llm.tables import limit_arrow_batches, read_documents
from quotemill.llm.vocabularies import vocabulary_path

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

# Words of up to this many characters are merged in vectorized batches. Longer words each use a heap.
MAX_BATCHED_WORD = 48

_SPACE_MARK = "▁"
_SLICE_BYTES = 2**20
_WORD_BATCH_SIZE = 2**18
_NORMALIZATION_PROBE = "  Ｔwo ﬁne\tlines,\r\n of 12 café́ 🦔 "

# A queue entry packs rank, position and merged piece id into one integer, so the minimum is the next merge.
_ID_BITS, _POSITION_BITS = 18, 27
_NO_PENDING_MERGE = 2**63 - 1


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalization. Unsupported models raise ValueError."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [
            model.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in range(model.get_piece_size())
        ]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._no_piece = len(pieces)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes.update(
            (int(i), bytes([byte])) for byte, i in enumerate(self._byte_ids)
        )
        self._surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(pieces) + 1)]
        )

        codepoint_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(codepoint_to_id) + 2, self._no_piece)
        self._character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())

        ranks = np.unique(
            [-model.get_score(i) for i in range(len(pieces))], return_inverse=True
        )[1].tolist()
        self._merges = {
            vocab[piece[:split]] << _ID_BITS
            | vocab[piece[split:]]: ranks[i] << _POSITION_BITS + _ID_BITS
            | i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs, self._entries = pd.Index(list(self._merges)), np.array(
            list(self._merges.values())
        )

        has_multiword_piece = any(" " in piece.lstrip(" ") for piece in vocab)
        probe_ids = self.encode(
            pa.array([_NORMALIZATION_PROBE]), np.zeros(1, np.int64), 0
        )[0].as_py()
        if (
            len(pieces) >= 2**_ID_BITS
            or has_multiword_piece
            or probe_ids != model.encode(_NORMALIZATION_PROBE)
        ):
            raise ValueError(
                f"{model_path} is not a lossless BPE model that splits at spaces"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode texts as token ids. Each text's 64-bit key determines which merges are dropped."""
        prefixed_texts = [" " + text if text else "" for text in texts.to_pylist()]
        offsets = lengths_to_offsets(list(map(len, prefixed_texts)))
        codepoints = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        )
        symbols = self._character_ids.take(codepoints, mode="clip")
        threshold = min(int(dropout * 2**64), 2**64 - 1)

        # No piece has a space after a non-space character, so words can be merged independently.
        is_space = codepoints == ord(" ")
        is_word_start = np.append(is_space & ~np.roll(is_space, 1), True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        for word_index in range(0, len(word_offsets) - 1, _WORD_BATCH_SIZE):
            batch_offsets = word_offsets[word_index : word_index + _WORD_BATCH_SIZE + 1]
            start, end = batch_offsets[0], batch_offsets[-1]
            text_salts = np.repeat(
                keys - (offsets[:-1] << _ID_BITS), np.diff(offsets.clip(start, end))
            )
            salts = (text_salts + (np.arange(start, end) << _ID_BITS)).view(np.uint64)
            self._merge_words(
                symbols[start:end], salts, batch_offsets - start, threshold
            )
        return self._with_byte_fallback(symbols, codepoints, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._no_piece).to_numpy()
        data, offsets = to_flat_bytes(
            self._surfaces.take(np.minimum(ids.astype(np.uint32), self._no_piece))
        )
        offsets = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        byte_strings = (
            data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in byte_strings],
            pa.string(),
        )

    def _merge_words(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        word_offsets: np.ndarray,
        threshold: int,
    ) -> None:
        """Apply merges in place, dropping those whose left symbol salt and merged piece id hash below `threshold`."""
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        for length in range(2, min(lengths.max(), MAX_BATCHED_WORD) + 1):
            positions = starts[lengths == length] + np.arange(length)[:, None]
            symbols[positions] = self._merge_side_by_side(
                symbols[positions], salts[positions], threshold
            )
        for i in np.flatnonzero(lengths > MAX_BATCHED_WORD):
            positions = slice(word_offsets[i], word_offsets[i + 1])
            symbols[positions] = self._merge_on_heap(
                symbols[positions].tolist(), int(salts[word_offsets[i]]), threshold
            )

    def _merge_side_by_side(
        self, words: np.ndarray, salts: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Apply vectorized merges to equal-length words, one per column. Symbols removed by a merge become -1.

        Each word is a circular linked list, closed by a final row of `_no_piece` sentinels that never merge.
        """
        length, n_words = words.shape
        symbols = np.append(words, np.full(n_words, self._no_piece))
        salts = salts.ravel()
        next_pos, prev_pos = (
            np.roll(np.arange(len(symbols)), shift) for shift in (-n_words, n_words)
        )
        pending_merges = np.full(len(symbols), _NO_PENDING_MERGE)
        changed = np.arange(words.size)
        while len(changed):
            pair_indices = self._pairs.get_indexer(
                symbols[changed] << _ID_BITS | symbols[next_pos[changed]]
            )
            matched = np.flatnonzero(pair_indices >= 0)
            candidates = changed[matched]
            entries = self._entries[pair_indices[matched]]
            is_dropped = (
                mix64(salts[candidates] + (entries & 2**_ID_BITS - 1).view(np.uint64))
                < threshold
            )
            pending_merges[candidates] = np.where(
                is_dropped, _NO_PENDING_MERGE, entries | candidates << _ID_BITS
            )

            best_merges = pending_merges.reshape(-1, n_words).min(axis=0)
            best_merges = best_merges[best_merges != _NO_PENDING_MERGE]
            left = best_merges >> _ID_BITS & 2**_POSITION_BITS - 1
            right = next_pos[left]
            symbols[left], symbols[right] = best_merges & 2**_ID_BITS - 1, -1
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            changed = np.concatenate((prev_pos[left], left))
            pending_merges[changed] = pending_merges[right] = _NO_PENDING_MERGE
        return symbols[: words.size].reshape(length, n_words)

    def _merge_on_heap(self, word: list[int], salt: int, threshold: int) -> list[int]:
        """Apply merges to one word of any length using a heap. Equivalent to `_merge_side_by_side`."""
        symbols = [*word, self._no_piece]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        heap = []

        def push_candidate(left: int) -> None:
            pair = symbols[left], symbols[next_pos[left]]
            entry = self._merges.get(pair[0] << _ID_BITS | pair[1])
            if entry is not None:
                rank, piece_id = divmod(entry, 2**_ID_BITS)
                if mix64((salt + (left << _ID_BITS) + piece_id) % 2**64) >= threshold:
                    heapq.heappush(heap, (rank, left, piece_id, pair))

        for position in range(len(word)):
            push_candidate(position)
        while heap:
            _, left, piece_id, pair = heapq.heappop(heap)
            right = next_pos[left]
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = piece_id, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        return symbols[:-1]

    def _with_byte_fallback(
        self, symbols: np.ndarray, codepoints: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Build token id lists from the remaining symbols, encoding out-of-vocabulary characters as UTF-8 bytes."""
        remaining = np.flatnonzero(symbols >= 0)
        oov_indices = np.flatnonzero(symbols[remaining] == self._no_piece)
        oov_codepoints = codepoints[remaining[oov_indices]]
        widths = np.ones(len(remaining), np.intp)
        widths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_codepoints, "right"
        )
        ids = np.repeat(symbols[remaining].astype(np.int32), widths)
        ids[ids == self._no_piece] = self._byte_ids[
            list(oov_codepoints.tobytes().decode("utf-32-le").encode())
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[np.searchsorted(remaining, offsets)].astype(
                np.int32
            ),
            ids,
        )


def encode_with_dropout(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = DROPOUT,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Tokenize `text` into an `ids` column. The result is deterministic for a given text, `doc_id` and seed.

    With no dropout, the ids match SentencePiece's, where tied merges are applied leftmost first. The exception
    is a literal space marker `▁` in the text, which is encoded as bytes so that it round-trips. Null or
    empty texts get no ids. Duplicate rows get identical ids, and a null `doc_id` is a valid key.

    `verify` decodes the ids in the same Python worker and adds `round_trip`, true if the result matches the text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    limit_arrow_batches(docs.sparkSession)

    def encode_slice(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = model.encode(texts, keys.to_numpy(), dropout)
        checks = {"round_trip": pc.equal(model.decode(ids), texts)} if verify else {}
        return pa.record_batch({"ids": ids, **checks}).to_struct_array()

    @arrow_udf("ids array<int>, round_trip boolean" if verify else "ids array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_slice(texts[rows], keys[rows])
                for rows in iter_slices(texts, _SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Spark runs it once, however many downstream expressions use the ids.
    return with_struct_fields(
        docs,
        encode.asNondeterministic()(text_or_empty(), xxhash64(lit(seed), "doc_id")),
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text, regardless of how it was segmented.

    Null lists decode to an empty string. Null, special and out-of-range ids are skipped, and
    invalid UTF-8 bytes become the replacement character.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.decode(id_lists[rows])
                for rows in iter_slices(id_lists, _SLICE_BYTES)
            ]
        )

    return decode(ids)


def dropout_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% merge dropout and report whether its ids decode back to the text."""
    model = PieceModel(vocabulary_path(MODEL_FILE))
    encoded_df = encode_with_dropout(
        read_documents(spark, data_dir).select("doc_id", "text"), model, verify=True
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )
