"""Test PII detection. All addresses, numbers, names and keys in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import create_df, records, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from vocalog.llm import (
    pii,
    pii_examples,
    pii_features,
    pii_patterns,
    queries,
    semi_markov,
)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        pii_examples.generate_synthetic_examples(
            documents(spark, [(k, generate_text(k)) for k in range(200)])
        )
    )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..--+ ()_é\n",
        "a",
        "b.c",
        "0",
        "25",
        "256",
        "0001.",
        "1.2.",
        "4111111111111111",
        "+1 555",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        assert pii_patterns.pattern_spans(text) == reference_pii_spans(text), text


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "1.", "+1 ", "@a-"])
def test_patterns_handle_long_repetitive_texts(unit):
    assert {
        kind for kind, *_ in pii_patterns.pattern_spans(unit * 200_000 + ".1.1.1")
    } <= {"ip", "email"}


def test_detects_pii_in_sample_documents(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in records(tables, "documents")}
    model_span_counts = Counter()
    results = collect_sorted(queries.personal_data(spark, tables))
    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        reference_spans = reference_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        assert counts == [
            sum(span[0] == kind for span in reference_spans)
            for kind in pii_patterns.PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        model_span_counts.update(
            span.split(":")[0]
            for span in spans.split(",")
            if span and span not in serialized_spans
        )
    n_secrets = sum(
        len(re.findall('(?i)token = "|AKIA', text)) for text in texts.values()
    )
    assert model_span_counts.pop("secret") >= 0.9 * n_secrets
    assert model_span_counts.total() <= 0.005 * len(texts)


def test_held_out_precision_and_recall(model):
    examples = [
        pii_examples.plant(generate_text(seed, 10)) for seed in range(1000, 1500)
    ]
    expected = {(k, span) for k, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (k, span) for k, (text, _) in enumerate(examples) for span in model.spans(text)
    }
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


def test_model_detects_entities_missed_by_patterns_at_end_of_long_text(spark, model):
    entities = {
        "email": "kim [at] sohan [dot] org",
        "ip": "10.0.0.1",
        "phone": "(212) 555-0147",
        "person": "Dr. Maria Lopez",
        "address": "221 Maple Street",
        "national_id": "078-05-1120",
    }
    text = f"😀 {generate_text(1, 5000)} in 1999, version 2.0 of " + " and then ".join(
        entities.values()
    )
    results = pii.detect_pii(
        documents(spark, [*EDGE_CASE_ROWS, (11, text)]), model
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS) + 1
    (row,) = [row for row in results if row.spans]
    assert [(kind, text[start:end]) for kind, start, end in row.spans] == list(
        entities.items()
    )
    assert [span.kind for span in row.pattern_spans] == ["ip"]


def test_detects_varied_name_formats_and_secrets_without_digits(spark, model):
    names = [
        "John Q. Murlon",
        "Mary O'Hanjel",
        "JOHN KIMSO",
        "Łukasz Verna",
        "Иван Мурлонов",
        "Μαρία Κιμλου",
    ]
    cases = [("", "person", name) for name in names] + [
        ("password=", "secret", "correcthorsebattery")
    ]
    texts = [
        f"so verba {prefix}{entity} and then kimlon" for prefix, _, entity in cases
    ]
    results = sorted(
        pii.detect_pii(documents(spark, enumerate(texts)), model).collect()
    )
    detected_entities = [
        [(kind, text[start:end]) for kind, start, end in row.spans]
        for row, text in zip(results, texts)
    ]
    assert detected_entities == [[case[1:]] for case in cases]


def test_detects_names_unseen_in_training(model):
    names = [
        "Oskar Lindqvist",
        "Priya Raman",
        "Tunde Adeyemi",
        "Noor Haddad",
        "Yuki Tanaka",
        "Ingrid Solberg",
    ]
    for name in names:
        assert model.spans(f"My name is {name} and I live here.") == [
            ("person", 11, 11 + len(name))
        ]


def test_false_positive_rate_is_low_on_python_documentation(model):
    texts = list(pytest.importorskip("pydoc_data.topics").topics.values())
    kind_counts = Counter(
        kind
        for spans in model.spans_of_all(texts, [()] * len(texts))
        for kind, *_ in spans
    )
    assert (
        kind_counts["secret"] + kind_counts["email"] <= 3
        and kind_counts.total() < sum(map(len, texts)) / 8000
    )


def test_pruning_matches_exhaustive_segment_scoring(model):
    def predict_unpruned(text):
        (batch,) = pii_features.segments([text])
        starts, end_offsets = np.nonzero(batch.valid.T)
        _, token_spans, char_spans = batch.places(starts, starts + end_offsets)
        bounds = [token.span() for token in re.finditer(r"[^\W_]+|[^ \t]", text)]
        all_spans = [
            [a, b]
            for k, (a, _) in enumerate(bounds)
            for _, b in bounds[k : k + pii_features.MAX_TOKENS]
        ]
        assert char_spans.tolist() == all_spans
        scores = model.scores(batch.features(starts, starts + end_offsets))
        rows, kinds = np.nonzero(
            semi_markov.viable_segment_mask(scores, model.transitions)
        )
        best_path = semi_markov.viterbi_decode(
            token_spans[rows], kinds, scores[rows, kinds], model.transitions
        )
        return [(model.kinds[kinds[k]], *all_spans[rows[k]]) for k in best_path]

    texts = ["", " \t", "\t ! "] + [
        pii_examples.plant(generate_text(seed, 20))[0] for seed in range(300)
    ]
    assert model.spans_of_all(texts, [()] * len(texts)) == list(
        map(predict_unpruned, texts)
    )


def test_vectorized_tokenization_matches_per_token_reference():
    rng = random.Random(0)
    text = "".join(rng.choices([*"aabABéÉя中09٣½  \t\n._😀", "x" * 14], k=5000)) + " "
    tokens = list(re.finditer(r"[^\W_]+|[^ \t]", text))
    attributes, ends = pii_features._tokenize(text)
    expected = np.array(
        [
            (
                *pii_features._token_attributes(token[0]),
                text[token.start() - 1] in " \t",
            )
            for token in tokens
        ]
    ).T
    assert ends.tolist() == [token.end() for token in tokens] and np.array_equal(
        attributes[1:], expected[1:]
    )
    assert (
        len(set(attributes[0]))
        == len(set(expected[0]))
        == len(set(zip(attributes[0], expected[0])))
    )


def test_batch_size_does_not_affect_spans(model, monkeypatch):
    text = " ".join(pii_examples.plant(generate_text(seed, 3))[0] for seed in range(40))
    expected = model.spans(text)
    monkeypatch.setattr(pii_features, "_STARTS_AT_ONCE", 7)
    assert expected and model.spans(text) == expected


def test_model_without_training_examples_predicts_no_spans(spark):
    untrained_model = pii.fit_span_model(
        create_df(
            spark,
            f"text string, spans {pii.SPANS_SCHEMA}",
            [(None, None), ("@", [None])],
        )
    )
    assert untrained_model.spans("call (212) 555-0147") == []
    empty_df = documents(spark, [])
    assert pii.detect_pii(
        empty_df, pii.fit_span_model(pii_examples.generate_synthetic_examples(empty_df))
    ).isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = np.array(
        [
            (start, start + size)
            for start in range(5)
            for size in (1, 2, 3)
            if start + size <= 6
        ]
    )
    scores = rng.normal(-0.5, 2, (len(spans), 2))
    transitions = rng.normal(size=(2, 2))

    def enumerate_paths(position):
        yield []
        for k in np.flatnonzero(spans[:, 0] >= position):
            yield from (
                [(k, kind), *rest]
                for kind in (0, 1)
                for rest in enumerate_paths(spans[k, 1])
            )

    def get_transitions(path):
        return [
            (a, b) for (i, a), (j, b) in pairwise(path) if spans[i, 1] == spans[j, 0]
        ]

    paths = list(enumerate_paths(0))
    weights = np.exp(
        [
            sum(scores[segment] for segment in path)
            + sum(transitions[t] for t in get_transitions(path))
            for path in paths
        ]
    )
    expected_marginals = np.zeros_like(scores)
    expected_transition_counts = np.zeros_like(transitions)
    for path, probability in zip(paths, weights / weights.sum()):
        for total, events in (
            (expected_marginals, path),
            (expected_transition_counts, get_transitions(path)),
        ):
            for event in events:
                total[event] += probability

    duplicated_batch = (
        np.repeat([0, 1], len(spans)),
        np.r_[spans, spans + 2],
        np.r_[scores, scores],
    )
    marginals, transition_counts = semi_markov.forward_backward(
        *duplicated_batch, transitions
    )
    assert marginals == pytest.approx(np.r_[expected_marginals, expected_marginals])
    assert transition_counts == pytest.approx(2 * expected_transition_counts)
    rows, kinds = np.nonzero(semi_markov.viable_segment_mask(scores, transitions))
    best_path = semi_markov.viterbi_decode(
        spans[rows], kinds, scores[rows, kinds], transitions
    )
    assert list(zip(rows[best_path], kinds[best_path])) == paths[weights.argmax()]
