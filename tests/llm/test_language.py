"""Tests for language identification: agreement with a byte-level reference coder, and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import records, collect_sorted
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from vocalog.llm import context_trees, language, queries

TRAINING_ROWS = [
    (1, "abracadabra", "a"),
    (2, "cad é 😀", "a"),
    (3, generate_text(3), "b"),
    (4, None, "c"),
    (5, "zzz", None),
]
TEXTS = [
    "",
    "abra",
    "abra",
    "abracadabra!",
    "漢 cad é\x00",
    None,
    generate_text(3),
    generate_text(4),
]


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits with a direct implementation of PPM method C with exclusions."""

    def context_byte_pairs(string):
        data = b"\xff" * order + string.encode()
        return [
            ([data[k - depth : k] for depth in range(order, -1, -1)], data[k])
            for k in range(order, len(data))
        ]

    context_counts, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in context_byte_pairs(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def assert_code_lengths_match(spark, models, texts):
    lengths_df = language.compute_code_lengths(
        documents(spark, list(enumerate(texts))), models
    )
    assert lengths_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "lengths",
    ]
    corpora = [
        [text for _, text, label in TRAINING_ROWS if label == lang] for lang in "ab"
    ]
    expected = [
        [reference_code_length(corpus, text or "", models.order) for corpus in corpora]
        for text in texts
    ]
    actual = [
        row.lengths for row in sorted(lengths_df.select("doc_id", "lengths").collect())
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-10)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_batches(spark, order, monkeypatch):
    models = language.fit_language_models(documents(spark, TRAINING_ROWS), order)
    monkeypatch.setattr(language, "BATCH_BYTES", 20)
    assert_code_lengths_match(spark, models, TEXTS)


def test_trees_respect_max_nodes_and_byte_probabilities_sum_to_one(spark):
    docs = documents(spark, TRAINING_ROWS)
    models = language.fit_language_models(docs, max_nodes=300)
    assert (
        sum(len(level.grams) for tree in models.trees.values() for level in tree) <= 300
    )
    code_lengths = context_trees.gram_code_lengths(
        int.from_bytes(b"han\0") + np.arange(256), models.trees["b"]
    )
    assert np.exp2(-code_lengths).sum() == pytest.approx(1)
    assert language.identify_languages(docs.limit(0), models).isEmpty()
    with pytest.raises(ValueError, match="too small"):
        language.fit_language_models(docs, max_nodes=1)


@pytest.mark.parametrize(("order", "max_nodes"), [(3, 45), (6, 400)])
def test_code_lengths_match_reference_across_buckets_and_slices(
    spark, monkeypatch, order, max_nodes
):
    monkeypatch.setattr(language, "_NODES_PER_BUCKET", 100)
    monkeypatch.setattr(language, "_GRAMS_PER_SLICE", 500)
    monkeypatch.setattr(language, "BATCH_BYTES", 2000)
    models = language.fit_language_models(
        documents(spark, TRAINING_ROWS), order, max_nodes
    )
    assert models.buckets.count > 3
    assert_code_lengths_match(
        spark, models, [*TEXTS, generate_text(9, 2000), "x" * 50_000]
    )


def test_small_max_nodes_preserves_predictions_on_edge_cases_and_ties(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    train_df = documents(spark, [*TRAINING_ROWS, (6, generate_text(3), "twin")])
    unbucketed, bucketed = (
        language.identify_languages(
            docs, language.fit_language_models(train_df, max_nodes=n)
        ).orderBy("doc_id", "bits")
        for n in (10**6, 300)
    )
    for expected, actual in zip(unbucketed.collect(), bucketed.collect(), strict=True):
        assert (
            tuple(actual) == pytest.approx(tuple(expected))
            and actual.lang_pred != "twin"
        )


def test_handles_edge_cases_ties_and_empty_training_data(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (11, "12 + 3 😀")])
    tied_models = language.fit_language_models(
        documents(spark, [(1, "same", "y"), (2, "same", "x")])
    )
    actual = collect_sorted(
        language.identify_languages(docs, tied_models), "doc_id", "lang_pred", "score"
    )
    assert actual == [
        (k, "und", 0) if k in (1, 2, 3, 11) else (k, "x", 0.5)
        for (k,) in collect_sorted(docs, "doc_id")
    ]
    empty_models = language.fit_language_models(docs.limit(0))
    assert set(
        collect_sorted(
            language.identify_languages(docs, empty_models),
            "lang_pred",
            "score",
            "bits",
        )
    ) == {("und", 0, None)}
    assert language.identify_languages(docs.limit(0), tied_models).isEmpty()


def test_held_out_accuracy(spark, tables):
    labels = {row["doc_id"]: row["lang"] for row in records(tables, "documents")}
    predictions = queries.predicted_languages(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
