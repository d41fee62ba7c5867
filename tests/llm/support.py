"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": ["ska", "vin", "dr", "øy", "hel", "tor", "ulf", "ne"],
    "south": ["ma", "ri", "po", "ción", "al", "que", "to", "ne"],
    "east": ["ка", "ми", "сто", "вич", "ра", "но", "ль"],
}


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0] for word in words
    )
    return text.rstrip(",. \n") + "."


# Nulls in every column, empty and very long texts, special characters, duplicate IDs and a duplicate row.
EDGE_CASE_DOCS = [
    (101, None, None, None, None),
    (102, "", "north", "a", 0),
    (103, " \t\r\n\x0b\x0c ", "north", "a", 7),
    (104, "12 + 34 = 46!", "south", None, 13),
    (None, generate_text(1, 70), None, "a", None),
    (None, generate_text(2, 70, "south"), "south", "a", None),
    (105, generate_text(3, 60), "north", "b", 1),
    (105, generate_text(3, 60), "north", "b", 1),
    (106, generate_text(4, 60), "north", "b", 1),
    (106, generate_text(5, 60, "east"), "east", "b", 1),
    (
        107,
        "Ünḯcode 🦔🦔 İSTANBUL ΟΔΟΣ 漢字。 x y\u0085z \x00 ▁ it's <|endoftext|> a..b, c.",
        "south",
        "b",
        5,
    ),
    (108, generate_text(6, 30_000), "north", "b", 7),
    (109, "a" * 5000, "north", "b", 5000),
    (110, "word", "north", "b", 4),
]


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def enumerate_texts(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def write_documents(data_dir, rows: list) -> str:
    """Write the rows to `documents.parquet` in `data_dir` and return the directory path."""
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Return the ID and text of every document in `data_dir`, replacing null text with an empty string."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def reference_apply_edits(text: str, edits: list[tuple]) -> str:
    parts, offset = [], 0
    for start, end, replacement in sorted(edits):
        parts += text[offset : max(start, 0)], replacement
        offset = max(offset, start, end)
    return "".join(parts) + text[offset:]


def count_row_values(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    table = table.select(*columns).toArrow() if isinstance(table, DataFrame) else table
    return Counter(zip(*(table[column].to_pylist() for column in columns)))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal column names, plus one with a dotted name."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "added", "a.b", *names))
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
