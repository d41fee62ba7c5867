from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm.packing import TOKENIZER_FILE
from quotemill.llm.tables import store
from quotemill.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    count_row_values,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

SHARED_PASSAGE = generate_text(99, 60)
CLEAN_DOCS = {
    i: (generate_text(200 + i, 200, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 4)
}
DIRTY_DOCS = {
    20: CLEAN_DOCS[0],
    21: (CLEAN_DOCS[1][0] + " one more", "south"),
    22: (
        f"{generate_text(22, 99)} 1{SHARED_PASSAGE}2 {generate_text(23, 99)}",
        "north",
    ),
    23: (f"{generate_text(24, 99)} 3{SHARED_PASSAGE}4", "north"),
    # Dummy password, not a real credential.
    24: (
        f"{generate_text(25, 50)} password=madeupmadeup {generate_text(26, 50)}",
        "north",
    ),
    25: ("これは別の言語です", None),
    26: ("12 34", "north"),
}
ROWS = [
    (i, text, lang, "web", len(text))
    for i, (text, lang) in (CLEAN_DOCS | DIRTY_DOCS).items()
]


def collect_stage_results(spark, docs) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := store(stage(spark, docs, "unused")))
    return results


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark):
    *stage_dfs, packed_df = collect_stage_results(spark, make_documents_df(spark, ROWS))
    texts = {row[0]: row[1] for row in ROWS}
    expected_changes = [
        {25: None, 26: None},
        {20: None, 21: None},
        {i: texts[i].replace(SHARED_PASSAGE, "") for i in (22, 23)},
        {24: texts[24].replace("password=madeupmadeup", "[REDACTED]")},
    ]
    for docs, changes in zip(stage_dfs, expected_changes):
        texts = {i: text for i, text in (texts | changes).items() if text}
        assert count_row_values(docs, "doc_id", "text", "n_chars") == Counter(
            (i, text, len(text)) for i, text in texts.items()
        )

    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    pieces = packed_df.orderBy("piece").collect()
    for doc_id, text in texts.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name, stage):
    conflicting_columns = (
        "others",
        "score",
        "repeats",
        "secrets",
        "kept_text",
        "new_text",
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), *conflicting_columns
    )
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    table = result_df.toArrow()
    assert set(count_row_values(table, "row", "a.b", *conflicting_columns)) == {
        ("mine",) * 8
    }
    assert ((101, None) in count_row_values(table, "doc_id", "text")) == (
        name != "language_id"
    )
    assert (108, 7) in count_row_values(table, "doc_id", "n_chars")


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
