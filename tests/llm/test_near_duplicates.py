import random
import re
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from quotemill.llm import near_duplicates
from quotemill.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    near_duplicate_components,
)
from quotemill.llm.shingles import SimilaritySettings, min_max_signature
from tests.llm.support import (
    count_row_values,
    make_documents_df,
    enumerate_texts,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_components(docs: list[tuple], shingle_size: int) -> Counter:
    """Compute the expected near-duplicate components by comparing every pair of documents."""
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in docs
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    labels = list(range(len(docs)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b))
            and labels[i] != labels[j]
        ):
            if 180 * len(a & b) >= 80 * (len(a) + len(b)):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (doc[0], label) for doc, label in zip(docs, labels) if doc[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    component_ids = [min_id_by_label.get(label) for label in labels]
    return Counter(
        (i, len(shingles), component_id, i == component_id)
        for (i, _), shingles, component_id in zip(docs, shingle_sets, component_ids)
    )


def make_word_sequence(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_components_match_brute_force(spark, corpus):
    assert count_row_values(
        near_duplicate_components(spark, corpus), *COLUMNS
    ) == brute_force_components(read_document_texts(corpus), 4)


def test_clustering_handles_threshold_transitive_matches_case_and_short_texts(spark):
    texts = [
        make_word_sequence("a", 0, 104),
        make_word_sequence("a", 0, 84),
        make_word_sequence("b", 0, 104),
        make_word_sequence("b", 0, 83),
    ]
    texts += [
        make_word_sequence("c", offset, offset + 100) for offset in range(400, -1, -8)
    ]
    texts += ["One  TWO", "one\ntwo", "two one", "É", "é", "", "", None]
    docs = [*enumerate_texts(texts), (None, make_word_sequence("a", 0, 103))]
    expected = brute_force_components(docs, 5)
    assert {
        (1, 80, 0, False),
        (3, 79, 3, True),
        (54, 96, 4, False),
        (None, 99, 0, False),
    } <= set(expected)
    assert (
        count_row_values(
            cluster_near_duplicates(make_documents_df(spark, docs)), *COLUMNS
        )
        == expected
    )


def test_prefix_filtering_is_exact_for_large_clusters_and_shared_passages(
    spark, as_on_a_cluster
):
    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    rng = random.Random(1)
    texts = [
        replace_random_words(make_word_sequence("family", 0, 90), rng.randint(0, 3))
        for _ in range(150)
    ]
    shared_passage_texts = [
        f"{make_word_sequence('passage', 0, 70)} {make_word_sequence(f'own{i}x', 0, rng.randint(7, 25))}"
        for i in range(150)
    ]
    texts += shared_passage_texts + [
        replace_random_words(text, 1) for text in shared_passage_texts[:40]
    ]
    rng.shuffle(texts)
    linker = near_duplicates._SimilarityLinker
    with mock.patch.object(
        linker, "_prefix_members", autospec=True, side_effect=linker._prefix_members
    ) as prefix_filter_spy:
        components_df = cluster_near_duplicates(
            make_documents_df(spark, enumerate_texts(texts)), block_weight=14_000
        )
    assert prefix_filter_spy.called
    assert count_row_values(components_df, *COLUMNS) == brute_force_components(
        enumerate_texts(texts), 5
    )


def test_min_max_signatures_are_unbiased_with_half_the_permutations():
    permutations = SimilaritySettings().permutations()
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(2000):
        all_hashes = rng.integers(-(2**63), 2**63, 5)
        signature_a, signature_b = (
            min_max_signature(hashes, permutations)
            for hashes in (all_hashes[:4], all_hashes[1:])
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert len(signature_a) == 2 * len(permutations) == 160
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.005)
    assert np.var(estimates) < 0.9 * 0.6 * 0.4 / 160


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text + " more"),
        (3, text),
        (3, text),
        (4, generate_text(2, 200)),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "document_key", "node"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_row_values(
        deduplicated_df, "doc_id", "kept", "document_key"
    ) == Counter((i, "mine", "mine") for i in (3, 4, 6, 7))
