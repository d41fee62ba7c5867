import hashlib
import os
import random
import re
from collections import Counter
from unittest import mock

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st

from quotemill.llm import repeats
from quotemill.llm.repeats import remove_repeats, repeat_removals
from quotemill.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.llm.support import (
    count_row_values,
    make_documents_df,
    enumerate_texts,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)


def reference_remove_repeats(
    texts: list[str], min_length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [text.encode() for text in texts]
    hashes_by_text = [
        [hash(data[i : i + min_length]) for i in range(len(data) - min_length + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    results = []
    for data, hashes in zip(encoded, hashes_by_text):
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_reference_removal(spark, texts, min_length, **options):
    rows = (
        remove_repeats(
            make_documents_df(spark, enumerate_texts(texts)), min_length, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        ([tuple(span) for span in row.repeats], row.kept_bytes) for row in rows
    ] == reference_remove_repeats(texts, min_length)


def find_repeats_in_shard(
    segments: list[tuple[str, int]], min_length: int
) -> list[tuple[int, int]]:
    """Return (segment index, start offset) for each repeated window, given (text, copy count) segments."""
    rows = [
        {"key": key, "data": text.encode(), "copies": copies}
        for key, (text, copies) in enumerate(segments)
    ]
    runs = repeats._search_shard(
        pa.RecordBatch.from_pylist(rows), min_length
    ).to_pylist()
    return [
        (run["key"], run["start"] + i) for run in runs for i in range(run["n_windows"])
    ]


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_suffix_array_and_lcp_match_brute_force(symbols, n_repeats):
    text = [*symbols * n_repeats, 0]
    suffixes = suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp = compute_permuted_lcp(np.array(text, np.uint16), suffixes)
    expected = [
        len(os.path.commonprefix([text[start:], text[predecessor:]]))
        for start, predecessor in enumerate(predecessors[:-1])
    ]
    assert lcp.tolist() == [*expected, 0]


def test_suffix_array_recursion_scales_only_with_repeated_content():
    symbols = random.Random(3).sample(range(1, 2**16), 3000)
    text = [*symbols, *symbols[:30], 0]
    with mock.patch(
        "quotemill.llm.suffix_array.suffix_array", wraps=suffix_array
    ) as suffix_array_spy:
        suffixes = suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert 0 < sum(len(call.args[0]) for call in suffix_array_spy.call_args_list) < 60


def test_segment_is_sorted_once_regardless_of_copy_count():
    segments = [("abcdef", 2**40), ("xcdefy", 1), ("uvwxyz", 1), ("mnop", 2)]
    with mock.patch.object(
        repeats, "suffix_array", wraps=suffix_array
    ) as suffix_array_spy:
        assert find_repeats_in_shard(segments, 4) == [
            (0, 0),
            (0, 1),
            (0, 2),
            (1, 1),
            (3, 0),
        ]
    assert [len(call.args[0]) for call in suffix_array_spy.call_args_list] == [
        len("abcdef|xcdefy|uvwxyz|mnop|0")
    ]


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=4, max_size=30), st.integers(1, 3)),
        min_size=1,
    )
)
def test_shard_search_counts_each_window_once_per_segment_copy(segments):
    windows = {
        (key, i): text[i : i + 4]
        for key, (text, _) in enumerate(segments)
        for i in range(len(text) - 3)
    }
    counts = Counter(
        window for (key, _), window in windows.items() for _ in range(segments[key][1])
    )
    assert find_repeats_in_shard(segments, 4) == [
        position for position, window in windows.items() if counts[window] > 1
    ]


def test_removals_match_reference(spark, corpus):
    texts = read_document_texts(corpus)
    expected = Counter(
        (
            i,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (i, text), (spans, kept_bytes) in zip(
            texts, reference_remove_repeats([text for _, text in texts], 200)
        )
    )
    removals_df = repeat_removals(spark, corpus)
    assert count_row_values(removals_df, *removals_df.columns) == expected


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=600))
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[200:400]}{delimiter}" for delimiter in "34"),
        passage[400:],
        passage[400:500],
        passage[500:],
        "x" * 200,
        "y" * 201,
        "(" + "period " * 900 + ")",
        "ab" * 100 + "a",
    ]
    assert_matches_reference_removal(spark, texts, 200)


def test_splitting_skewed_anchors_does_not_change_result(spark, as_on_a_cluster):
    rng = random.Random(2)
    texts = [
        generate_text(i, 8)
        + " the passage that all of them have "
        + generate_text(-i, 8)
        for i in range(1, 150)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(60)]
    assert_matches_reference_removal(spark, texts, 14, max_anchor_segments=3)


def test_finds_repeats_across_shards_within_one_task(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3000,
        }
    )
    long_text = generate_text(7, 50_000)
    assert_matches_reference_removal(
        spark, [long_text, long_text.replace("torulf", "tor-ulf")], 200
    )


def test_drops_partial_utf8_characters_from_text_and_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate_texts(["1 shared é!", "2 shared è?", None])),
        "key",
        "data",
        "repeats",
    )
    rows = remove_repeats(docs, 6).orderBy("doc_id").collect()
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"1\xa9!", "1!"),
        (b"2\xa8?", "2?"),
        (b"", ""),
    ]
    assert {(row.key, row.data, row["a.b"]) for row in rows} == {("mine",) * 3}
