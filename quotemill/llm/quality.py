"""Heuristic quality filtering: line-level cleaning followed by document-level checks.

Implemented as a single projection of built-in functions, so it needs no shuffle or Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    flatten,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quotemill.llm.columns import let, text_or_empty, with_struct_fields
from quotemill.llm.tables import read_documents

_SPACES = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|•·]|\s[>›]\s"
_UP_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?…।؟]["'”’»)\]]*(?:\s+|\z)|[。！？])"""

# Lowercase phrases that identify a line as website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "is licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    Line rules are evaluated in order, and the first match is recorded as the failure:

    - `navigation`: the line has at least one menu separator, such as `|`, per `menu_item_chars` characters.
    - `boilerplate`: it contains a `boilerplate` phrase and is no longer than `max_boilerplate_chars`.
      Longer lines are assumed to be content that merely mentions the phrase.
    - `punctuation`: less than `min_sentence_percent` of it precedes its last sentence boundary.

    A document fails if it has fewer than `min_words` words, if more than `max_repeat_percent` of them
    are in repeated trigrams, or if failed lines account for more than `max_lost_percent` of its text.
    """

    menu_item_chars: int = 40
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 300
    min_sentence_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail the quality rules and flag whether each document should be kept.

    Adds these columns, computed on the original text:

    - `n_words`, `word_chars`, `n_symbols`: words are split on ASCII whitespace.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    - `base_failed`: the text is too short or too repetitive, regardless of the line rules.

    Also adds these columns from the line rules:

    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: lines removed by each rule.
    - `lost_chars`: number of code points in removed lines. Blank lines are never removed.
    - `clean_text`: the remaining lines.
    - `kept`: `base_failed` is false and the removed text is within its limit. Thresholds are inclusive.

    Null text is treated as empty, so its counts are 0 and it is not kept. Rows are evaluated independently,
    so duplicate rows get identical results. For long texts, the cost is dominated by sorting the trigrams.
    """
    words = array_remove(split(text_or_empty(), _SPACES), "")
    lines = transform(
        split(text_or_empty(), "\n"),
        lambda line: struct(line.alias("text"), _first_failed_rule(line, rules)),
    )
    metrics = struct(
        let(words, _word_metrics).alias("words"),
        let(lines, _line_metrics).alias("lines"),
    )
    return with_struct_fields(
        docs, let(metrics, lambda m: _evaluate_quality(m["words"], m["lines"], rules))
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    def contains_boilerplate(lower_line: Column) -> Column:
        return reduce(
            lambda acc, phrase: acc | lower_line.contains(phrase),
            rules.boilerplate,
            lit(False),
        )

    length = F.length(line).cast("long")
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR)).cast("long")
    sentence_chars = F.length(regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0)).cast(
        "long"
    )
    return (
        when(~line.rlike(_WORD_CHARACTER), lit(None))
        .when(n_separators * rules.menu_item_chars >= length, "navigation")
        .when(
            (length <= rules.max_boilerplate_chars)
            & let(lower(line), contains_boilerplate),
            "boilerplate",
        )
        .when(100 * sentence_chars < rules.min_sentence_percent * length, "punctuation")
        .alias("failed")
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(array_join(words, "")).cast("long").alias("word_chars"),
        when(size(words) > 3, _count_repeated_words(words))
        .otherwise(0)
        .cast("long")
        .alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Trigrams are sorted with their positions so duplicates are adjacent."""

    def find_repeated_positions(trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            current, previous = trigrams[i], trigrams[i - 1]
            return (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )

        def get_pair_positions(i: Column) -> Column:
            return array(
                *(
                    trigrams[i - lag]["place"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        duplicate_idx = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
        return array_distinct(flatten(transform(duplicate_idx, get_pair_positions)))

    n_trigrams = size(words) - 2
    shifted = (F.slice(words, start, n_trigrams) for start in (1, 2, 3))
    trigrams = arrays_zip(*shifted, sequence(lit(1), n_trigrams))
    named_trigrams = trigrams.cast(
        "array<struct<a: string, b: string, c: string, place: int>>"
    )
    return size(let(sort_array(named_trigrams), find_repeated_positions))


def _line_metrics(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return (
            size(F.filter(lines, lambda line: line["failed"] == rule))
            .cast("long")
            .alias(rule)
        )

    non_blank = F.filter(lines["text"], lambda line: line.rlike(_WORD_CHARACTER))
    failed = F.filter(lines, lambda line: line["failed"].isNotNull())["text"]
    passed = F.filter(lines, lambda line: line["failed"].isNull())["text"]
    return struct(
        let(non_blank, lambda texts: size(texts) - size(array_distinct(texts)))
        .cast("long")
        .alias("n_dup_lines"),
        F.length(array_join(lines["text"], "")).cast("long").alias("all_chars"),
        F.length(array_join(failed, "")).cast("long").alias("lost_chars"),
        array_join(passed, "\n").alias("clean_text"),
        *map(count_failures, LINE_RULES),
    )


def _evaluate_quality(words: Column, lines: Column, rules: QualityRules) -> Column:
    exceeds_repeat_limit = (
        100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
    )
    base_failed = (words["n_words"] < rules.min_words) | exceeds_repeat_limit
    exceeds_removal_limit = (
        100 * lines["lost_chars"] > rules.max_lost_percent * lines["all_chars"]
    )
    return struct(
        words["n_words"].alias("n_words"),
        words["word_chars"].alias("word_chars"),
        regexp_count(text_or_empty(), lit(_SYMBOL)).cast("long").alias("n_symbols"),
        lines["n_dup_lines"].alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        *(lines[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
        lines["lost_chars"].alias("lost_chars"),
        lines["clean_text"].alias("clean_text"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with a SHA-256 hash of its cleaned text."""
    cleaned = clean_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )
