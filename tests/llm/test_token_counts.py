import base64
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, when

from quotemill.llm.tables import read_documents
from quotemill.llm.token_counts import RANKS_FILE, SPLIT_PATTERN, TokenCounter
from quotemill.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    count_row_values,
    reference_apply_edits,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"
FRAGMENTS = [
    "the",
    "re",
    "'",
    "'ll",
    "s",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "!",
    "12",
    "é",
    "🦔",
    "。",
    " ",
    "\x1c",
]


@pytest.fixture(scope="module")
def count():
    lines = Path(vocabulary_path(RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def test_token_counts_match_full_text_encoding(spark, corpus, count):
    indexed_df = TokenCounter(vocabulary_path(RANKS_FILE)).index(
        read_documents(spark, corpus)
    )
    assert count_row_values(indexed_df, "doc_id", "n_tokens") == Counter(
        (i, count(text)) for i, text in read_document_texts(corpus)
    )


@pytest.mark.parametrize("leaf_chars", [1, 9])
def test_token_counts_are_exact_after_two_rounds_of_random_edits(
    spark, count, leaf_chars
):
    def generate_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    def generate_random_edits() -> list[tuple]:
        starts = [rng.randint(-2, 70) for _ in range(rng.randint(0, 6))]
        return [
            (
                start,
                start + rng.choice([-1, 0, 1, 2, 9, 60]),
                generate_random_text(rng.choice([0, 2, 20])),
            )
            for start in starts
        ]

    rng = random.Random(leaf_chars)
    rows = [
        (generate_random_text(50), generate_random_edits(), generate_random_edits())
        for _ in range(3000)
    ]
    counter = TokenCounter(vocabulary_path(RANKS_FILE), leaf_chars)
    edited_once_df = counter.apply_edits(
        counter.index(
            spark.createDataFrame(
                rows, f"text string, edits {EDITS_TYPE}, later {EDITS_TYPE}"
            )
        )
    )
    edited_twice_df = counter.apply_edits(
        edited_once_df.withColumnRenamed("later", "edits")
    )
    expected = [
        reference_apply_edits(reference_apply_edits(text, first_edits), second_edits)
        for text, first_edits, second_edits in rows
    ]
    assert count_row_values(edited_twice_df, "text", "n_tokens") == Counter(
        (text, count(text)) for text in expected
    )


def test_editing_long_text_reencodes_only_surrounding_region(spark, count):
    text = generate_text(1, 40_000)
    edits = [(100_000, 100_003, "new words")]
    counter = TokenCounter(vocabulary_path(RANKS_FILE))
    docs = spark.createDataFrame([(text, edits)], f"text string, edits {EDITS_TYPE}")
    row = counter.apply_edits(counter.index(docs)).first()
    assert row.n_tokens == count(reference_apply_edits(text, edits))
    assert 0 < row.n_encoded_chars < 600


def test_apply_edits_handles_nulls_missing_trees_and_conflicting_columns(spark):
    rows = [
        (None, [(0, 0, "a b")]),
        ("a b", None),
        ("a b c", [None, (None, 1, "x"), (1, 3, None)]),
        (None, None),
    ]
    counter = TokenCounter(vocabulary_path(RANKS_FILE))
    indexed_df = counter.index(
        with_conflicting_columns(
            spark.createDataFrame(rows, f"text string, edits {EDITS_TYPE}"), "n_tokens"
        )
    )
    for docs in indexed_df, indexed_df.withColumn(
        "token_tree", when(lit(False), col("token_tree"))
    ):
        actual = count_row_values(counter.apply_edits(docs), "text", "n_tokens", "row")
        assert actual == {
            ("a b", 2, "mine"): 2,
            ("a c", 2, "mine"): 1,
            ("", 0, "mine"): 1,
        }
    assert counter.apply_edits(indexed_df.limit(0)).isEmpty()
