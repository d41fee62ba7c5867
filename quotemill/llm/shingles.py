"""Word shingling, min-max hash signatures, and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.buffers import (
    to_flat_bytes,
    concat_ranges,
    mix64,
    iter_slices,
    find_true_runs,
)

_SLICE_BYTES = 2**17
_WORD_BATCH_SIZE = 2**16
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for the near-duplicate threshold and LSH candidate generation.

    Documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent`. They are candidates if they match in any of `n_bands` bands of `band_size` values.
    The default false negative rate is three in a million at exactly 80 percent, and far lower for closer pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.n_bands % 2:
            raise ValueError(
                "n_bands must be even: half the bands hold minima, and half hold maxima"
            )

    def permutations(self) -> np.ndarray:
        """Return odd multipliers that each permute the 32-bit hashes, one for every two signature values."""
        shape = self.n_bands * self.band_size // 2, 1
        return np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words produces one shingle of all its words. A text that is null or has no words produces none.
    """
    weights = mix64(np.arange(1, shingle_words + 1, dtype=np.uint64)) | 1
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        word_hashes, word_offsets = _hash_words(texts[row_slice])
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_words), 0)
        n_windows = len(padded) - shingle_words
        shingles = mix64(
            sum(weight * padded[i : i + n_windows] for i, weight in enumerate(weights))
        ).view(np.int64)
        for text_idx, n_words in enumerate(np.diff(word_offsets).tolist()):
            start = word_offsets[text_idx] + text_idx * shingle_words
            text_shingles = np.sort(
                shingles[
                    start : start + max(n_words - shingle_words + 1, min(n_words, 1))
                ]
            )
            yield np.delete(
                text_shingles, np.flatnonzero(text_shingles[1:] == text_shingles[:-1])
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and each text's offset into them. A word is hashed by summing its (position, byte) hashes."""
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = find_true_runs(in_word)
    hash_sums = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        lengths = ends[batch] - starts[batch]
        byte_slice = slice(starts[batch_start], ends[batch][-1])
        indexed_bytes = (
            concat_ranges(1, lengths).view(np.uint64) << 8
            | data[byte_slice][in_word[byte_slice]]
        )
        hash_sums[batch] = np.diff(
            np.cumsum(mix64(indexed_bytes))[np.cumsum(lengths) - 1],
            prepend=np.uint64(0),
        )
    return mix64(hash_sums), np.searchsorted(starts, offsets)


def min_max_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return a set's minimum under each permutation, followed by its maximum under each (Ji et al., 2013).

    Two sets match on either value with probability equal to their Jaccard similarity. The two events are
    slightly negatively correlated, so the fraction of matching values has lower variance than with plain MinHash.
    """
    hashes = shingles.astype(np.uint32)
    minima = np.full(len(permutations), 2**32 - 1, np.uint32)
    maxima = np.zeros(len(permutations), np.uint32)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = (
            permutations * hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
        )
        minima = np.minimum(minima, permuted.min(axis=1))
        maxima = np.maximum(maxima, permuted.max(axis=1))
    return np.concatenate((minima, maxima))


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature to one 64-bit LSH bucket per band. No band uses a permutation twice."""
    indexed_values = (
        np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) << 32 | signatures
    )
    return (
        mix64(indexed_values)
        .reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of similar pairs by exact Jaccard. Expects a bounded number of non-empty sets."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    order = all_shingles.argsort(kind="stable")
    starts, ends = find_true_runs(all_shingles[order[1:]] == all_shingles[order[:-1]])
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]

    # Only shingles shared by several sets affect intersections. Each is a column of the incidence matrix.
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        set_counts = ends[batch] - starts[batch] + 1
        incidence = np.zeros((len(shingle_sets), len(set_counts)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[batch], set_counts)],
            np.repeat(np.arange(len(set_counts)), set_counts),
        ] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return 100 * intersection_sizes >= min_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
