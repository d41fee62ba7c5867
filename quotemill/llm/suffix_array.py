"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Uses SA-IS induced sorting (Nong, Zhang and Chan, 2009) and the irreducible LCP values of Kärkkäinen, Manzini
and Puglisi (2009). A text is an array of small integers terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np

_EMPTY = -1
_MIN_BLOCK, _MAX_BLOCK = 512, 8192
_MIN_MEAN_BUCKET = 4


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    _, s_suffixes = _induce_both(
        text, is_s_type, _bucket_by_first_symbol(text, lms_positions)
    )
    sorted_lms = s_suffixes.compress(is_lms.take(s_suffixes))
    names = _name_lms_substrings(text, lms_positions, sorted_lms)
    if int(names.max()) + 1 < len(names):
        tied_ranks, tied_suffixes = _sort_tied_suffixes(names)
        sorted_lms[tied_ranks] = lms_positions.take(tied_suffixes)

    return _bucket_by_first_symbol(
        text, np.concatenate(_induce_both(text, is_s_type, sorted_lms))
    )


def compute_permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and the length of their common prefix, in text order.

    If the symbols preceding the two suffixes match, the LCP is one less than at the previous
    position. Only the remaining, irreducible, values need direct comparison, eight bytes at a time.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes[1:]], predecessors[suffixes[0]] = suffixes[:-1], suffixes[-1]
    match_ends = np.zeros_like(suffixes)
    match_ends[-1] = len(text) - 1
    starts = np.flatnonzero(np.roll(text, 1)[:-1] != text.take(predecessors[:-1] - 1))
    pred_starts, length = predecessors[starts], 0
    words = np.ndarray(
        len(text), "<u8", np.pad(text, (0, 8)), strides=text.itemsize
    ).copy()
    while len(starts):
        diff_bits = words[length:].take(starts) ^ words[length:].take(pred_starts)
        n_equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        match_ends[starts] = starts + length + n_equal_bits // (8 * text.itemsize)
        active = np.flatnonzero(diff_bits == 0)
        starts = starts.take(active)
        pred_starts = pred_starts.take(active)
        length = length + 8 // text.itemsize
    np.maximum.accumulate(match_ends, out=match_ends)
    return predecessors, np.subtract(match_ends, np.arange(len(text)), out=match_ends)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _bucket_by_first_symbol(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Stable-sort suffixes into buckets by their first symbol."""
    return suffixes.take(text.take(suffixes).argsort(kind="stable"))


def _induce_both(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L-type and S-type suffixes, each in the order induced from the LMS suffixes."""
    l_suffixes = _induce(text, ~is_s_type, lms_positions)
    # The second scan mirrors the first. The sentinel cannot be induced from any suffix, and sorts first.
    is_inducible = np.append(is_s_type[:-1], False)
    s_suffixes_desc = _induce(
        text.max() - text,
        is_inducible,
        l_suffixes.compress(is_inducible.take(l_suffixes - 1))[::-1],
    )
    return l_suffixes, np.append(s_suffixes_desc, len(text) - 1)[::-1]


def _induce(
    text: np.ndarray, is_inducible: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Run one induced sorting pass, in which suffix i appends suffix i - 1 to its bucket if it `is_inducible`.

    Each bucket holds its induced suffixes followed by its seeds.
    """
    # No inducible suffix starts with the smallest symbol, so 0 can mean there is nothing to append.
    bucket_before = np.roll(text * is_inducible, 1)
    n_inducible = np.bincount(bucket_before, minlength=int(text.max()) + 1)
    n_inducible[0], seed_buckets = 0, text.take(seeds)
    bucket_sizes = n_inducible + np.bincount(seed_buckets, minlength=len(n_inducible))
    slots = np.full(bucket_sizes.sum(), _EMPTY)
    slots[np.arange(len(seeds)) + np.cumsum(n_inducible).take(seed_buckets)] = seeds
    scan = (
        _scan_in_blocks if len(slots) > _MIN_MEAN_BUCKET * len(bucket_sizes) else _scan
    )
    scan(slots, np.cumsum(bucket_sizes) - bucket_sizes, bucket_before)
    return slots.compress(is_inducible.take(slots))


def _scan(slots: np.ndarray, heads: np.ndarray, bucket_before: np.ndarray) -> None:
    slots = memoryview(slots)
    heads = heads.tolist()
    bucket_before = memoryview(bucket_before)
    for suffix in slots:
        if bucket := bucket_before[suffix]:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _scan_in_blocks(
    slots: np.ndarray, heads: np.ndarray, bucket_before: np.ndarray
) -> None:
    """Run a vectorized `_scan` for large buckets, in blocks that stop at the first empty slot."""
    n_scanned = 0
    block_size = _MIN_BLOCK
    indices = np.arange(_MAX_BLOCK)
    while n_scanned < len(slots):
        block = slots[n_scanned : n_scanned + block_size]
        min_idx = block.argmin()
        block = block[:min_idx] if block[min_idx] == _EMPTY else block
        n_scanned = n_scanned + len(block)
        block_size = min(2 * len(block) + _MIN_BLOCK, _MAX_BLOCK)

        buckets = bucket_before.take(block)
        source_indices = buckets.argsort(kind="stable")[
            len(block) - np.count_nonzero(buckets) :
        ]
        buckets = buckets.take(source_indices).astype(np.intp)
        ranks = indices[: len(source_indices)]
        # NumPy keeps the last value for a repeated index, so assigning in reverse finds each bucket's first new entry.
        targets = heads.take(buckets) + ranks
        heads[buckets[::-1]] = ranks[::-1]
        targets -= heads.take(buckets)
        slots[targets] = block.take(source_indices) - 1
        heads[buckets] = targets + 1


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each LMS substring, in text order."""
    by_position = np.empty(len(text), np.intp)
    by_position[lms_positions] = np.diff(lms_positions, append=len(text) - 1)
    last_offsets = by_position[sorted_lms]

    is_new_name = np.diff(last_offsets, prepend=-1) != 0
    pending, offset = np.flatnonzero(~is_new_name), 0
    while len(pending):
        symbols = text[offset:]
        differs = symbols.take(sorted_lms.take(pending)) != symbols.take(
            sorted_lms.take(pending - 1)
        )
        is_new_name[pending] = differs
        pending = pending.compress(~differs & (last_offsets.take(pending) > offset))
        offset = offset + 1

    ranks = np.cumsum(is_new_name) - 1
    by_position[sorted_lms] = ranks
    return by_position[lms_positions].astype(np.min_scalar_type(ranks[-1]))


def _sort_tied_suffixes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the reduced text's suffixes whose first name is not unique, and return their ranks and start positions.

    Comparisons stop at a unique name, so the recursion needs only the first in each run of unique names.
    """
    counts = np.bincount(names)
    is_tied = (counts > 1).take(names)
    positions = np.flatnonzero(is_tied | np.roll(is_tied, 1) | (names == 0))
    ranks = np.cumsum(np.bincount(names.take(positions)) > 0) - 1
    sorted_suffixes = positions.take(
        suffix_array(
            ranks.take(names.take(positions)).astype(np.min_scalar_type(ranks[-1]))
        )
    )
    return np.flatnonzero(np.repeat(counts > 1, counts)), sorted_suffixes.compress(
        is_tied.take(sorted_suffixes)
    )
