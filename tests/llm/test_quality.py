import re
from collections import Counter

from quotemill.llm.quality import QualityRules, clean_lines, quality_verdicts
from tests.llm.support import (
    count_row_values,
    make_documents_df,
    enumerate_texts,
    generate_text,
    uses_python_udf,
    read_document_texts,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_reference(spark, corpus):
    quality_df = quality_verdicts(spark, corpus)
    assert not uses_python_udf(quality_df)
    table = quality_df.toArrow()
    assert count_row_values(table, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (i, *reference_base_metrics(text)) for i, text in read_document_texts(corpus)
    )
    assert (True, True) not in count_row_values(table, "base_failed", "kept")


def test_counts_overlapping_ngrams_and_exact_duplicate_lines(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx \nx\r\nx",
        "a b\nc a\tb  c",
    ]
    actual = count_row_values(
        clean_lines(make_documents_df(spark, enumerate_texts(texts))),
        "doc_id",
        "n_repeat_words",
        "n_dup_lines",
    )
    assert sorted(actual) == [(0, 0, 0), (1, 4, 0), (2, 6, 0), (3, 5, 2), (4, 6, 0)]


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    paragraph = generate_text(1, 90).replace("\n", " ")
    valid_lines = [
        paragraph,
        "",
        "She said “stop.”",
        "これは文です。",
        f"{generate_text(2, 60)} The privacy policy was long. tail",
    ]
    valid_lines[-1] = valid_lines[-1].replace("\n", " ")
    rejected_lines = [
        "Home | News | About.",
        "Shop > Shoes > Red",
        "This site USES COOKIES.",
        "Read more",
        "Ok. then no end",
    ]
    text = "\n".join(line for pair in zip(rejected_lines, valid_lines) for line in pair)
    row = clean_lines(make_documents_df(spark, enumerate_texts([text]))).first()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.lost_chars == sum(map(len, rejected_lines))
    assert row.kept


def test_rejects_document_only_when_removed_text_exceeds_threshold(spark):
    texts = ["One two.\nno stop1", "One two.\nno stop12"]
    cleaned_df = clean_lines(
        make_documents_df(spark, enumerate_texts(texts)), QualityRules(min_words=1)
    )
    assert sorted(count_row_values(cleaned_df, "doc_id", "base_failed", "kept")) == [
        (0, False, True),
        (1, False, False),
    ]


def test_preserves_extra_columns_and_filters_long_text_efficiently(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate_texts([generate_text(1, 40_000, "south")])),
        "words",
        "lines",
        "KEPT",
    )
    row = clean_lines(docs).filter("kept").first()
    assert (row["row"], row["a.b"], row["words"], row["kept"]) == (
        "mine",
        "mine",
        "mine",
        True,
    )
    assert "KEPT" not in row
