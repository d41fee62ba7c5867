import zlib
from collections import Counter

import hypothesis
import numpy as np
import pyarrow.parquet as pq
from hypothesis import strategies as st

from quotemill.llm.language import (
    identify_languages,
    is_recognised,
    language_predictions,
    train_language_models,
)
from quotemill.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.support import (
    SYLLABLES,
    count_row_values,
    make_documents_df,
    enumerate_texts,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
    write_documents,
)

LABELLED_DOCS = [
    (i, generate_text(i, 150, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 10)
]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.text("abé", max_size=60), st.text("abcé", min_size=1, max_size=60))
def test_automaton_parses_text_into_longest_matches(sample, text):
    sample, text = sample.encode(), text.encode()
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in sample
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    assert count_phrases(
        build_automaton(sample), np.frombuffer(text, np.uint8)[:, None]
    ).tolist() == [n_phrases]


def test_predicts_every_document_and_only_texts_without_letters_are_undetermined(
    spark, corpus
):
    rows = language_predictions(spark, corpus).collect()
    expected = Counter(
        (i, is_held_out(i), not any(map(str.isalpha, text)))
        for i, text in read_document_texts(corpus)
    )
    assert (
        Counter((row.doc_id, row.held_out, row.lang_pred == "und") for row in rows)
        == expected
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels = count_row_values(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "lang"
    )
    predicted = count_row_values(
        language_predictions(spark, data_dir).filter("held_out"), "doc_id", "lang_pred"
    )
    assert (predicted & labels).total() >= 0.99 * predicted.total()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, text, "leaked" if is_held_out(i) else lang)
        for i, text, lang in LABELLED_DOCS
    ]
    predicted = count_row_values(
        language_predictions(spark, write_documents(tmp_path, rows)),
        "doc_id",
        "lang_pred",
    )
    assert predicted == Counter((i, lang) for i, _, lang in LABELLED_DOCS)


def test_prediction_uses_full_text_and_unseen_scripts_are_not_recognised(spark):
    models = train_language_models(
        make_documents_df(spark, LABELLED_DOCS), sample_docs=5, sample_bytes=3000
    )
    assert [(model.name, model.n_bytes) for model in models] == [
        (name, 3000) for name in sorted(SYLLABLES)
    ]
    texts = [
        generate_text(50, 2000) + generate_text(51, 5000, "south"),
        generate_text(52, 40, "east").upper(),
        "これは別の言語です",
        None,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate_texts(texts)), "score"
    )
    predictions = (
        identify_languages(docs, models)
        .withColumn("recognised", is_recognised())
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions if row.recognised] == ["south", "east"]
    assert (predictions[3].lang_pred, predictions[3].score, predictions[3]["a.b"]) == (
        "und",
        0,
        "mine",
    )


def test_breaks_ties_alphabetically_and_returns_undetermined_without_models(spark):
    docs = make_documents_df(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert count_row_values(
        identify_languages(docs, train_language_models(docs)), "lang_pred", "score"
    ) == {("aa", 0.5): 2}
    assert count_row_values(identify_languages(docs, []), "lang_pred", "score") == {
        ("und", 0): 2
    }
