"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's training sample. The phrase
count times the log of the sample size estimates the text's code length, in bits, for that language.
The language with the shortest code length is predicted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    when,
    xxhash64,
)

from quotemill.errors import JobError
from quotemill.llm.buffers import to_flat_bytes, lengths_to_offsets, iter_slices
from quotemill.llm.columns import text_or_empty, with_struct_fields
from quotemill.llm.suffix_automaton import build_automaton, count_phrases
from quotemill.llm.tables import limit_arrow_batches, read_documents
from quotemill.operators.ranking import top_k

UNDETERMINED = "und"

# Model size limits: documents sampled per language, bytes retained from them, and number of languages.
SAMPLE_DOCS = 256
SAMPLE_BYTES = 2**17
MAX_LANGUAGES = 256

# Block size for vectorized parsing. Phrases never cross a block boundary.
BLOCK_BYTES = 256

_LETTER = r"\p{L}"
_SLICE_BYTES = 2**21
_PREDICTION_SCHEMA = "lang_pred string, score double, match_length double"


class LanguageModel(NamedTuple):
    """A suffix automaton built from an `n_bytes` training sample of one language."""

    name: str
    n_bytes: int
    automaton: np.ndarray


def train_language_models(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> list[LanguageModel]:
    """Train one suffix automaton per `lang` and return the models sorted by name.

    Each language is trained on up to `sample_bytes` of blocks sampled across `sample_docs` texts.
    Texts and blocks are both sampled by hash, so the model does not depend on row order. Blocks are
    deduplicated, and rows with no label or no letters are ignored. An automaton is about twelve
    times the size of its sample. Raises JobError if there are more than `MAX_LANGUAGES` labels.
    """

    def fit(docs: pa.Table) -> pa.Table:
        blocks, _, _ = _blocks(docs["text"].combine_chunks())
        unique_blocks = sorted(
            {block.tobytes().rstrip(b"\0") for block in blocks},
            key=lambda x: (zlib.crc32(x), x),
        )
        sample = b"\n".join(unique_blocks)[:sample_bytes]
        automaton = build_automaton(sample).tobytes()
        return pa.table(
            {
                "lang": docs["lang"][:1],
                "n_bytes": [len(sample)],
                "automaton": [automaton],
            }
        )

    sampled_df = _sample_per_language(
        labelled_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)),
        sample_docs,
    )
    models_df = sampled_df.groupBy("lang").applyInArrow(
        fit, "lang string, n_bytes bigint, automaton binary"
    )
    return [
        LanguageModel(row.lang, row.n_bytes, np.frombuffer(row.automaton, np.int32))
        for row in sorted(models_df.collect())
    ]


def _sample_per_language(labelled_df: DataFrame, n_docs: int) -> DataFrame:
    """Return the `n_docs` distinct texts with the lowest hashes for each language.

    Approximate counts are used to pre-filter the rows, so only about twice that many are shuffled.
    """
    hashed_df = labelled_df.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise JobError(f"lang has more than {MAX_LANGUAGES} different values")
    fractions = (
        when(col("lang") == lang, (2 * n_docs + 20) / n_texts)
        for lang, n_texts in counts
    )
    return top_k(
        hashed_df.filter(col("draw") <= coalesce(*fractions, lit(0))).distinct(),
        ["lang"],
        ["draw"],
        n_docs,
    )


def identify_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Parse each `text` in full, ignoring case, digits and ASCII punctuation, and add:

    - `lang_pred`: the language with the lowest normalised phrase count. Ties go to the first name.
    - `score`: its confidence from 0 to 1, a softmax over the negated normalised phrase counts.
    - `match_length`: its mean phrase length in bytes, which is near 1 for a script not in its sample.

    Texts that are null or have no letters get `und` with both metrics set to 0, as do all texts when
    `models` is empty. Rows are classified independently, and long texts are parsed in chunks.
    """
    limit_arrow_batches(docs.sparkSession)
    # Broadcast plain tuples so that the model class does not have to be installed on the executors.
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        list(map(tuple, models))
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_models = [LanguageModel(*fields) for fields in broadcast_models.value]
        return pa.concat_arrays(
            [
                _predict(texts[rows], local_models)
                for rows in iter_slices(texts, _SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not run it for both a downstream filter and the projection.
    return with_struct_fields(docs, predict.asNondeterministic()(text_or_empty()))


def is_recognised(min_score: float = 0.5, min_match_length: float = 2.0) -> Column:
    """Return a predicate for `identify_languages` rows that pass both the score and match length thresholds."""
    return (col("score") > min_score) & (col("match_length") >= min_match_length)


def _predict(texts: pa.Array, models: list[LanguageModel]) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    match_lengths = np.zeros(len(texts))
    valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
    if models and len(valid_indices):
        blocks, block_offsets, lengths = _blocks(texts.take(valid_indices))
        phrases_per_block = np.concatenate(
            list(_count_block_phrases(blocks, models)), axis=1
        )
        n_phrases = (
            np.add.reduceat(phrases_per_block, block_offsets, axis=1)
            - -lengths % BLOCK_BYTES
        )
        bits_per_phrase = np.log2([[model.n_bytes + 1] for model in models])
        normalised_counts = n_phrases * bits_per_phrase / bits_per_phrase.max()
        best_indices = normalised_counts.argmin(axis=0)
        predictions[valid_indices] = [models[index].name for index in best_indices]
        scores[valid_indices] = 1 / np.exp(
            normalised_counts.min(axis=0) - normalised_counts
        ).sum(axis=0)
        match_lengths[valid_indices] = (
            lengths / n_phrases[best_indices, np.arange(len(best_indices))]
        )
    columns = (
        pa.array(predictions, pa.string()),
        pa.array(scores),
        pa.array(match_lengths),
    )
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "match_length"])


def _count_block_phrases(
    blocks: np.ndarray, models: list[LanguageModel]
) -> Iterator[np.ndarray]:
    """Yield phrase counts by language and block, in batches sized to fit the CPU cache."""
    batch_size = _SLICE_BYTES // BLOCK_BYTES * 2
    for start in range(0, len(blocks), batch_size):
        transposed_blocks = np.ascontiguousarray(blocks[start : start + batch_size].T)
        yield np.stack(
            [count_phrases(model.automaton, transposed_blocks) for model in models]
        )


def _blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lowercase, space-terminated words and split them into blocks of `BLOCK_BYTES`.

    Also returns each text's first block index and unpadded length. The last block of each text is
    padded with zero bytes, which never occur in a sample and so count as one phrase each.
    """
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    is_word_byte = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    dropped_indices = np.flatnonzero(~(is_word_byte | np.roll(is_word_byte, 1)))
    words = np.delete(np.where(is_word_byte, data, np.uint8(ord(" "))), dropped_indices)
    offsets = offsets - np.searchsorted(dropped_indices, offsets)
    lengths = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], -lengths % BLOCK_BYTES), 0)
    return (
        padded.reshape(-1, BLOCK_BYTES),
        lengths_to_offsets(-(-lengths // BLOCK_BYTES))[:-1],
        lengths,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked `held_out` and excluded from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return identify_languages(
        docs, train_language_models(docs.filter("NOT held_out"))
    ).drop("text", "lang")
