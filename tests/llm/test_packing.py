import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotemill.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    packed_pieces,
)
from quotemill.llm.pieces import tokenize_into_pieces
from quotemill.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    count_row_values,
    make_documents_df,
    read_document_texts,
    with_conflicting_columns,
)


def reference_chunks(texts, tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    chunks = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


def get_sequence_lengths(table) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks have no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        count_row_values(table, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available_capacity = capacity - sum(current_bin[:-1])
        candidate_pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available_capacity
        ]
        if candidate_pairs:
            pair = max(candidate_pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(current_bin)
    return bins


def test_chunks_match_tokenizer_output_and_are_densely_packed(spark, corpus):
    table = packed_pieces(spark, corpus).toArrow()
    expected = reference_chunks(read_document_texts(corpus), TOKENIZER_FILE, 2048)
    checksums = Counter((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected)
    assert (
        count_row_values(table, "doc_id", "piece", "start", "length", "ids_crc32")
        == checksums
    )
    sequence_lengths = get_sequence_lengths(table)
    assert max(sequence_lengths, default=0) <= 2048
    assert len(sequence_lengths) <= 1.002 * sum(sequence_lengths) / 2048 + 1


def test_best_two_fit_swaps_shortest_chunk_for_a_pair_to_save_a_sequence():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


def test_histogram_packing_matches_reference_bin_packing():
    for seed in range(300):
        rng = random.Random(seed)
        lengths = rng.choices(
            rng.sample(range(1, 31), rng.randint(1, 9)), k=rng.randint(0, 50)
        )
        planned_bins = [
            pattern
            for pattern, count in best_two_fit(Counter(lengths), 30)
            for _ in range(count)
        ]
        assert planned_bins == reference_bin_packing(lengths, 30)


def test_assembled_sequences_preserve_all_token_ids_with_custom_tokenizer(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "length", "ids", "piece"
    )
    chunks_df = tokenize_into_pieces(docs, vocabulary_path("byte_bpe_50k.json"), 300)
    actual = Counter()
    for row in assemble_sequences(pack_pieces(chunks_df, 300)).collect():
        end_offsets = 4 * np.cumsum(row.lengths)
        assert len(row.ids) == end_offsets[-1] <= 4 * 300
        actual.update(
            (i, bytes(row.ids[start:end]))
            for i, start, end in zip(row.doc_ids, [0, *end_offsets], end_offsets)
        )
    expected = reference_chunks(
        [row[:2] for row in EDGE_CASE_DOCS], "byte_bpe_50k.json", 300
    )
    assert actual == Counter((chunk[0], chunk[4]) for chunk in expected)


def test_packs_many_identical_chunks_with_conflicting_columns(spark, as_on_a_cluster):
    chunks_df = with_conflicting_columns(
        spark.range(3000).selectExpr("IF(id < 2000, 3, 4) AS length"),
        "slot",
        "draw",
        "offset",
    )
    table = pack_pieces(chunks_df, 10).toArrow()
    assert get_sequence_lengths(table) == [10] * 1000
    assert count_row_values(table, "slot", "draw", "a.b") == {("mine",) * 3: 3000}


@pytest.mark.parametrize("length", ["NULL", "0", "11"])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(1).selectExpr(f"int({length}) AS length"), 10)
