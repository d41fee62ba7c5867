"""Exact substring deduplication using sharded suffix arrays.

A *window* is any `min_length`-byte substring of a text. Its *anchor* is its minimizer, the fixed-width
substring with the lowest hash, so identical windows have the same anchor. Consecutive windows that share
an anchor form a *segment*. Segments are partitioned by anchor, so all occurrences of a window land in
the same shard regardless of corpus size, and that shard's suffix array finds the exact matches. Hashes
are only used to route segments: a collision adds a little work but does not affect the result.

Segments with a unique anchor cannot contain a repeat, so their bytes are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from quotemill.llm.buffers import (
    to_flat_bytes,
    concat_ranges,
    iter_slices,
    find_true_runs,
)
from quotemill.llm.columns import (
    digest,
    document_key,
    let,
    text_or_empty,
    unpack_row,
    pack_row,
    with_struct_fields,
)
from quotemill.llm.suffix_array import compute_permuted_lcp, suffix_array
from quotemill.llm.tables import (
    limit_arrow_batches,
    read_documents,
    store,
    store_and_count,
)
from quotemill.storage.scratch import release

MIN_REPEAT_BYTES = 200

# To limit skew, anchors with more distinct segments than this are split, using each window as its own anchor.
MAX_ANCHOR_SEGMENTS = 1024

_REMOVAL_SCHEMA = "repeats array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"
_MAX_SEGMENT_WINDOWS = 512
_SHARD_BYTES = 2**19
_HASHED_BYTES = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Texts are UTF-8. Occurrences may be in the same document and may overlap, but never cross
    document boundaries. All occurrences are removed, including the first. Adds these columns:

    - `repeats`: the maximal removed spans, as byte offsets `start` (inclusive) and `end` (exclusive).
    - `kept_bytes`: the remaining bytes, concatenated.
    - `kept_text`: the remaining text, dropping partial characters at span boundaries.

    Null text is treated as empty, and nothing is removed from texts shorter than `min_length`.
    Duplicate rows count as repeats of each other. Long texts are segmented like any other text.
    """
    limit_arrow_batches(docs.sparkSession)
    key = document_key().alias("key")
    data = text_or_empty().cast("binary").alias("data")
    texts = docs.select(key, data, lit(1).alias("copies"))
    runs = _find_repeated_windows(
        texts, min_length, -(-min_length // 3), max_anchor_segments
    )
    span = struct(
        "start", (col("start") + col("n_windows") + min_length - 1).alias("end")
    )
    spans = store(runs.groupBy("key").agg(collect_set(span).alias("repeats")))
    release(runs)
    docs_with_spans = unpack_row(
        docs.select(pack_row(), key).join(spans.hint("shuffle_hash"), "key", "left"),
        "repeats",
    )
    return with_struct_fields(
        docs_with_spans,
        arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()(data, "repeats"),
    )


def _find_repeated_windows(
    texts: DataFrame, min_length: int, anchor_width: int, max_anchor_segments: int
) -> DataFrame:
    """Return runs of repeated windows (`key`, `start`, `n_windows`) for texts with `key`, `data` and `copies`."""
    occurrences = _find_candidate_segments(texts, min_length, anchor_width)
    # Partial aggregation deduplicates segments, so each task shuffles a given segment only once.
    segments = store(
        occurrences.groupBy("anchor", "data")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("key", digest("data"))
    )
    is_skewed = (col("count") > max_anchor_segments) & lit(anchor_width < min_length)
    skewed_anchors, n_skewed = store_and_count(
        segments.groupBy("anchor").count().filter(is_skewed)
    )
    if n_skewed:
        regular_segments, skewed_segments = (
            segments.join(skewed_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
        skewed_runs = _find_repeated_windows(
            skewed_segments, min_length, min_length, max_anchor_segments
        )
        runs = _search_shards(regular_segments, min_length).union(skewed_runs)
    else:
        runs = _search_shards(segments, min_length)
    positions = occurrences.select("key", "start", digest("data").alias("segment"))
    joined = positions.join(
        runs.toDF("segment", "offset", "n_windows").hint("shuffle_hash"), "segment"
    )
    text_runs = store(
        joined.select("key", (col("start") + col("offset")).alias("start"), "n_windows")
    )
    release(occurrences, segments, skewed_anchors)
    return text_runs


def _find_candidate_segments(
    texts: DataFrame, min_length: int, anchor_width: int
) -> DataFrame:
    """Return the `start` and `data` of every segment whose `anchor` occurs more than once."""
    texts = texts.select("key", "data", col("copies").cast("long")).filter(
        length("data") >= min_length
    )
    find_segments = partial(
        _split_into_segments, min_length=min_length, anchor_width=anchor_width
    )
    segments = store(
        texts.mapInArrow(
            find_segments,
            "key binary, start int, length int, anchor bigint, twice boolean",
        )
    )
    repeated_anchors = store(
        segments.groupBy("anchor")
        .agg((bool_or("twice") | (count("*") > 1)).alias("shared"))
        .filter("shared")
    )
    segments_by_key = store(
        segments.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("start", "length", "anchor"))).alias(
                "segments"
            )
        )
    )
    release(segments, repeated_anchors)

    def add_segment_bytes(data: Column) -> Column:
        return transform(
            "segments",
            lambda s: s.withField("data", substring(data, s["start"] + 1, s["length"])),
        )

    texts_with_segments = texts.join(segments_by_key.hint("shuffle_hash"), "key")
    candidates = store(
        texts_with_segments.select(
            "key", "copies", inline(let(col("data"), add_segment_bytes))
        )
    )
    release(segments_by_key)
    return candidates


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. `twice` is set if the anchor repeats within the segment or `copies` > 1."""
    for batch in batches:
        for row_slice in iter_slices(batch["data"], 32 * _HASHED_BYTES):
            data, offsets = to_flat_bytes(batch["data"][row_slice])
            for chunk_start in range(0, len(data) - min_length + 1, _HASHED_BYTES):
                chunk = data[chunk_start : chunk_start + _HASHED_BYTES + min_length - 1]
                boundaries = (
                    np.concatenate((offsets, offsets - min_length + 1)) - chunk_start
                )
                starts, n_windows, anchors, anchor_repeats = _find_anchor_runs(
                    chunk, boundaries, min_length, anchor_width
                )
                starts = starts + chunk_start
                lengths = n_windows + min_length - 1
                text_idx = np.searchsorted(offsets, starts, "right") - 1
                columns = {
                    "key": batch["key"][row_slice].take(text_idx),
                    "start": (starts - offsets[text_idx]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors,
                    "twice": anchor_repeats
                    | (batch["copies"][row_slice].to_numpy()[text_idx] > 1),
                }
                yield pa.record_batch(columns).filter(
                    starts + lengths <= offsets[text_idx + 1]
                )


def _find_anchor_runs(
    data: np.ndarray, boundaries: np.ndarray, min_length: int, anchor_width: int
) -> tuple[np.ndarray, ...]:
    """Return the start, size and anchor of each run of same-anchor windows, and whether the anchor position changes.

    Runs are also split at `boundaries` and at a fixed size limit, which only periodic text reaches.
    """
    hashes = _sliding_reduce(
        data * _HASH_MULTIPLIER,
        anchor_width,
        lambda a, b: (a ^ a >> 15) * _HASH_MULTIPLIER + b,
    )
    indexed_hashes = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(
        indexed_hashes, min_length - anchor_width + 1, np.minimum
    )

    change_idx = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
        np.clip(boundaries, 0, len(minimizers)),
    )
    change_idx = change_idx[change_idx < len(minimizers)]
    weights = np.random.default_rng(0).integers(-(2**63), 2**63, anchor_width)
    anchors = (
        np.lib.stride_tricks.sliding_window_view(data, anchor_width)[
            minimizers[change_idx].astype(np.uint32)
        ]
        @ weights
    )

    is_start = np.append(True, anchors[1:] != anchors[:-1]) | np.isin(
        change_idx, boundaries
    )
    part_idx = (
        change_idx - np.maximum.accumulate(change_idx * is_start)
    ) // _MAX_SEGMENT_WINDOWS
    is_start |= np.diff(part_idx, prepend=0) > 0
    starts = change_idx[is_start]
    ends = np.append(starts[1:], len(minimizers))
    return (
        starts,
        ends - starts,
        anchors[is_start],
        minimizers[starts] != minimizers[ends - 1],
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, using repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _search_shards(segments: DataFrame, min_length: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, min_length) for shard in _group_into_shards(batches)
        )

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        search_partition, "key binary, start bigint, n_windows bigint"
    )


def _group_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into shards of bounded size, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["data"], _SHARD_BYTES):
            shard = pa.concat_batches([*pending, batch[row_slice]])
            anchors = shard["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            pending = [shard[last_anchor_start:]]
            yield shard[:last_anchor_start]
    yield from pending


def _search_shard(shard: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Find runs of repeated windows by counting occurrences in each LCP interval of the suffix array.

    Each distinct segment is indexed once, with its windows weighted by the segment's `copies`.
    """
    data, offsets = to_flat_bytes(shard["data"])
    # UTF-8 never uses the highest byte values, so adding 2 frees 1 for the separator and 0 for the sentinel.
    text = np.append(np.insert(data + 2, offsets[1:], 1), np.uint8(0))
    segment_starts = offsets[:-1] + np.arange(len(shard))
    n_windows = np.diff(offsets) - min_length + 1
    copies = np.zeros(len(text), np.int64)
    copies[concat_ranges(segment_starts, n_windows)] = np.repeat(
        shard["copies"].to_numpy(), n_windows
    )

    suffixes = suffix_array(text)
    _, plcp = compute_permuted_lcp(text, suffixes)
    # Identical windows form an interval in which every suffix after the first has an LCP of at least `min_length`.
    windows = suffixes.compress((copies > 0).take(suffixes))
    interval_ids = np.cumsum(plcp.take(windows) < min_length)
    is_repeated = np.zeros(len(text), bool)
    is_repeated[windows] = (np.bincount(interval_ids, copies.take(windows)) > 1).take(
        interval_ids
    )

    starts, ends = find_true_runs(is_repeated)
    segment_idx = np.searchsorted(segment_starts, starts, "right") - 1
    runs = {
        "key": shard["key"].take(segment_idx),
        "start": starts - segment_starts[segment_idx],
        "n_windows": ends - starts,
    }
    return pa.record_batch(runs)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping spans, remove them, and concatenate the remaining bytes."""
    repeats, kept_bytes, kept_texts = [], [], []
    for data, text_spans in zip(texts.to_pylist(), spans):
        merged = (
            _merge_spans(*(field.to_numpy() for field in text_spans.values.flatten()))
            if text_spans.is_valid
            else []
        )
        boundaries = [0, *(offset for span in merged for offset in span), len(data)]
        parts = [
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        repeats.append(merged)
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    span_lists = pa.array(
        repeats, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    columns = (
        span_lists,
        pa.array(kept_bytes, pa.binary()),
        pa.array(kept_texts, pa.string()),
    )
    return pa.StructArray.from_arrays(columns, ["repeats", "kept_bytes", "kept_text"])


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for repeats of at least 200 bytes, with a hash of the remaining bytes."""
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (octet_length(text_or_empty()) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
