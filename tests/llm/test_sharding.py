import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.llm.sharding import (
    sample_communication_matrix,
    shard_assignments,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    count_row_values,
    uses_python_udf,
    read_document_texts,
    with_conflicting_columns,
)


def expected_shard_positions(n_rows: int, n_shards: int) -> Counter:
    return Counter((i % n_shards, i // n_shards) for i in range(n_rows))


def test_assigns_each_document_one_slot_in_balanced_shards(spark, corpus):
    assignments_df = shard_assignments(spark, corpus)
    assert not uses_python_udf(assignments_df)
    table = assignments_df.toArrow()
    texts = read_document_texts(corpus)
    expected = Counter(
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for i, text in texts
    )
    assert (
        count_row_values(table, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert count_row_values(table, "shard", "slot") == expected_shard_positions(
        len(texts), 24
    )


@pytest.mark.parametrize(
    "sizes", [[], [0, 1], [5, 0, 70, 3], [30_000_000_000, 7, 12_000_000_001]]
)
def test_matrix_row_and_column_sums_match_sender_and_shard_sizes(sizes):
    matrix = sample_communication_matrix(sizes, 4, seed=1)
    assert matrix.min(initial=0) >= 0
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [
        len(range(shard, sum(sizes), 4)) for shard in range(4)
    ]


def test_matrix_entries_follow_hypergeometric_distribution():
    samples = np.array(
        [sample_communication_matrix([4, 6, 5], 3, seed) for seed in range(3000)]
    )
    for sender, size in enumerate([4, 6, 5]):
        expected_pmf = [
            math.comb(5, k) * math.comb(10, size - k) / math.comb(15, size)
            for k in range(5)
        ]
        for shard in range(3):
            assert [
                np.mean(samples[:, sender, shard] == k) for k in range(5)
            ] == pytest.approx(expected_pmf, abs=0.035)


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    df = spark.range(0, 6000, numPartitions=5)
    baseline, same_seed_result, other_seed_result = (
        shuffle_into_shards(df, 3, seed).toPandas().sort_values("id")
        for seed in (1, 1, 2)
    )
    assert (
        baseline.values.tolist()
        == same_seed_result.values.tolist()
        != other_seed_result.values.tolist()
    )
    assert abs(baseline["id"].corr(baseline["shard"])) < 0.05
    assert abs(baseline["id"].corr(baseline["slot"])) < 0.05
    assert np.mean(np.diff(baseline["shard"]) == 0) == pytest.approx(1 / 3, abs=0.03)


def test_duplicate_rows_with_conflicting_columns_are_distributed_evenly(
    spark, as_on_a_cluster
):
    df = with_conflicting_columns(
        spark.range(100).selectExpr("1 AS doc_id"),
        "shard",
        "sender",
        "position",
        "_range",
    )
    table = shuffle_into_shards(df, 7).toArrow()
    assert count_row_values(table, "shard", "slot") == expected_shard_positions(100, 7)
    assert count_row_values(table, "row", "a.b", "sender", "position", "_range") == {
        ("mine",) * 5: 100
    }


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 2),
        str(tmp_path / "shards"),
        rows_per_part=10,
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("part=*/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))
