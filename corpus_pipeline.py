"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages
except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, when

from quotemill.functions.structs import alias_columns
from quotemill.llm.columns import unpack_row, pack_row
from quotemill.llm.language import (
    identify_languages,
    is_recognised,
    train_language_models,
)
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.packing import tokenize_documents, pack_pieces
from quotemill.llm.repeats import remove_repeats
from quotemill.llm.secret_ledger import SecretLedger, redacted
from quotemill.llm.tables import read_documents, store
from quotemill.storage.scratch import release, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents written in one of the corpus's labelled languages.

    Documents with null text or no letters are also dropped. The result is empty if no document has a label.
    """
    return _unpack_metadata(
        identify_languages(_pack_metadata(docs), train_language_models(docs)).filter(
            is_recognised()
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and drop documents that become blank as a result."""
    has_no_repeats = size("repeats") == 0
    deduplicated_df = remove_repeats(_pack_metadata(docs)).filter(
        has_no_repeats | col("kept_text").rlike(r"\S")
    )
    return _unpack_metadata(
        deduplicated_df, when(has_no_repeats, col("text")).otherwise(col("kept_text"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    scanned_df = SecretLedger(spark, scratch_path(spark, "secret-ledger")).scan(
        _pack_metadata(docs)
    )
    return _unpack_metadata(scanned_df, redacted(col("text"), col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and position."""
    packed_df = pack_pieces(tokenize_documents(docs))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", pack_row()).withColumn(
        "row", col("row").withField("text", lit(""))
    )


def _unpack_metadata(df: DataFrame, text: Column | str = "text") -> DataFrame:
    """Restore the packed columns with the given `text`, recomputing `n_chars` where the text changed."""
    updated_df = df.select("row", "text", *alias_columns(new_text=text))
    new_text = col("new_text")
    n_chars = when(new_text != col("text"), length(new_text)).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", new_text).withField("n_chars", n_chars)
    return unpack_row(updated_df.select(row.alias("row")))
