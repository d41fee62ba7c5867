from collections import Counter
from unittest import mock

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import strategies as st

from quotemill.llm import merge_dropout
from quotemill.llm.merge_dropout import (
    MODEL_FILE,
    PieceModel,
    decode_ids,
    dropout_segmentations,
    encode_with_dropout,
)
from quotemill.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    enumerate_texts,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(vocabulary_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(MODEL_FILE))


def encode(model, texts, dropout):
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)) << 50, dropout
    ).to_pylist()


def test_segmentations_round_trip_through_model_and_sentencepiece(
    spark, corpus, library
):
    rows = dropout_segmentations(spark, corpus).toArrow().to_pylist()
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)
    assert Counter(
        (row["doc_id"], library.decode(row["ids"]) or "") for row in rows
    ) == Counter(read_document_texts(corpus))


def test_token_ids_match_sentencepiece_without_dropout(model, library, data_dir):
    texts = [
        (row[1] or "").replace("▁", "_")
        for row in EDGE_CASE_DOCS + read_document_texts(data_dir)
    ] + [" " * 70, "=" * 333]
    assert encode(model, texts, 0) == library.encode(texts)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.text() | st.text("the ▁\n"), min_size=1, max_size=4), st.floats(0, 1)
)
def test_text_round_trips_at_any_dropout_rate(model, texts, dropout):
    assert (
        model.decode(
            pa.array(encode(model, texts, dropout), pa.list_(pa.int32()))
        ).to_pylist()
        == texts
    )


def test_batched_encoding_matches_heap_encoding(model):
    texts = [row[1] for row in EDGE_CASE_DOCS]
    batched_ids = encode(model, texts, 0.3)
    with mock.patch.object(merge_dropout, "MAX_BATCHED_WORD", 0):
        assert encode(model, texts, 0.3) == batched_ids


def test_token_count_with_dropout_matches_sentencepiece(model, library):
    text = generate_text(1, 20_000, "south")
    reference_ids = library.encode(text, enable_sampling=True, alpha=0.2)
    assert len(encode(model, [text], 0.2)[0]) == pytest.approx(
        len(reference_ids), rel=0.015
    )
    assert len(encode(model, [text], 1)[0]) == len(text) + 1


def test_token_ids_depend_on_seed_and_doc_id_but_not_partitioning(spark, model):
    def collect_token_ids(docs, seed):
        return [
            row.ids
            for row in encode_with_dropout(docs, model, seed=seed)
            .orderBy("doc_id")
            .collect()
        ]

    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate_texts([generate_text(1, 200)] * 3)), "ids"
    )
    baseline = collect_token_ids(docs, 1)
    assert (
        baseline == collect_token_ids(docs.coalesce(1), 1) != collect_token_ids(docs, 2)
    )
    assert baseline[0] != baseline[1] != baseline[2]


def test_decode_handles_null_invalid_and_special_ids(spark, model, library):
    rows = [
        (None,),
        ([],),
        ([1, None, -5, 10**6, *library.encode("ok"), 2],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    texts = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(decode_ids("ids", model))
        .collect()
    )
    assert [row[0] for row in texts] == ["", "", "ok", "�"]
