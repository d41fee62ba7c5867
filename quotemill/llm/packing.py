"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so a single packing plan is computed from the length
histogram, which has at most `capacity` entries regardless of corpus size. The plan maps rank ranges
within each length to sequences. Spark then ranks the pieces and joins them to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.columns import unpack_row, pack_row
from quotemill.llm.pieces import tokenize_into_pieces
from quotemill.llm.slots import with_random_slots
from quotemill.llm.tables import read_documents, store
from quotemill.llm.vocabularies import vocabulary_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


class Pattern(NamedTuple):
    """A combination of piece `lengths` shared by `n_sequences` sequences."""

    lengths: list[int]
    n_sequences: int


class _Placement(NamedTuple):
    """Assignment of a slot range of same-length pieces to sequences, with `per_sequence` pieces in each."""

    length: int
    first_slot: int
    end_slot: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, packing contiguously from offset 0.

    Pieces of equal length are assigned in random order, so sequences do not preserve input order.
    Duplicate rows are treated as separate pieces, and empty input gives empty output. Raises
    ValueError if any length is null or outside the range 1 to `capacity`.
    """
    random_key = xxhash64(monotonically_increasing_id()).alias("draw")
    materialized = store(
        pieces.select(
            pack_row(), col("length").cast("long").alias("length"), random_key
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    placements = _build_placements(
        pieces.sparkSession, best_two_fit(histogram, capacity)
    )
    assigned = with_random_slots(materialized, "length", col("draw")).join(
        broadcast(placements), "length"
    )
    assigned = assigned.filter("slot >= first_slot AND slot < end_slot").selectExpr(
        "row",
        "first_sequence + (slot - first_slot) div per_sequence AS sequence_id",
        "first_offset + (slot - first_slot) % per_sequence * length AS offset",
    )
    return unpack_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus per-piece `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("pieces.doc_id AS doc_ids"),
            expr("pieces.length AS lengths"),
        )
    )


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[Pattern]:
    """Yield packing patterns for a histogram of piece lengths.

    Greedily fill a sequence with the longest pieces that fit, then replace its shortest piece with
    the best-fitting pair of remaining pieces if that wastes less space. Each pattern is reused until
    too few pieces of one of its lengths remain, so there are only a few patterns per length.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available = remaining.copy()
        lengths = []
        free_space = capacity
        while (candidates := np.flatnonzero(available[: free_space + 1])).size:
            lengths.append(int(candidates[-1]))
            available[lengths[-1]] -= 1
            free_space -= lengths[-1]
        pair = _find_best_pair(available, free_space + lengths[-1])
        if sum(pair) > lengths[-1]:
            lengths[-1:] = pair
        pattern_counts = np.bincount(lengths, minlength=capacity + 1)
        n_sequences = int((remaining[lengths] // pattern_counts[lengths]).min())
        remaining -= n_sequences * pattern_counts
        yield Pattern(lengths, n_sequences)


def _find_best_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths that best fill `free_space`, or []. Ties go to the most balanced pair."""
    available = np.flatnonzero(counts[:free_space])
    shorter = available[2 * available <= free_space][::-1]
    longer = available[np.searchsorted(available, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (counts[shorter] > 1), longer + shorter, 0)
    return (
        [int(longer[sums.argmax()]), int(shorter[sums.argmax()])] if sums.any() else []
    )


def _build_placements(spark: SparkSession, patterns: Iterator[Pattern]) -> DataFrame:
    """Build the packing plan DataFrame. It is bounded by capacity, not corpus size, so it is safe to broadcast."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_slot = n_assigned[length]
            n_assigned[length] += per_sequence * n_sequences
            rows.append(
                _Placement(
                    length,
                    first_slot,
                    n_assigned[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    schema = pa.schema([(name, pa.int64()) for name in _Placement._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in rows], schema)
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Run `tokenize_into_pieces` with the default tokenizer and sequence length for the corpus."""
    return tokenize_into_pieces(
        docs, vocabulary_path(TOKENIZER_FILE), SEQUENCE_TOKENS, by_word=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a 2,048-token sequence and a checksum of its token ids."""
    pieces = tokenize_documents(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
