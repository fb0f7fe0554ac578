"""PII detection using fixed patterns, plus a semi-Markov conditional random field for the entities they miss."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from vocalog.llm import semi_markov
from vocalog.llm.batches import map_texts
from vocalog.llm.documents import text_of
from vocalog.llm.pii_features import (
    MAX_TOKENS,
    N_FEATURES,
    N_TRANSITION_FEATURES,
    Segments,
    segments,
)
from vocalog.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from vocalog.llm.training import run_adagrad, fit_in_shards, hash_sample

PII_KINDS = (*PATTERN_KINDS, "person", "address", "national_id", "account", "secret")
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
MAX_TRAINING_EXAMPLES = 8000

# Margin that keeps an upper bound on a sum of float32 weights valid despite rounding error.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF. `weights` has a column per kind, and a row per hashed feature, then one per preceding kind."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    max_tokens: int = MAX_TOKENS

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[N_FEATURES:]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def spans(
        self, text: str, excluded: Sequence[tuple[str, int, int]] = ()
    ) -> list[tuple[str, int, int]]:
        """Return the entities in the highest-scoring labelling of the whole text that overlaps no `excluded` span."""
        return self.spans_of_all([text], [excluded])[0]

    def spans_of_all(
        self, texts: Sequence[str], excluded: Sequence[Sequence[tuple[str, int, int]]]
    ) -> list[list]:
        """Return the `spans` of each text in a batch. Each result is independent of the other texts."""
        predictions = [[] for _ in texts]
        if not texts:
            return predictions
        candidates = map(self._viable, segments(texts, self.max_tokens))
        text_ids, token_spans, char_spans, kinds, scores = map(
            np.concatenate, zip(*candidates)
        )
        sort_order = np.lexsort((token_spans[:, 0], text_ids))
        unique_ids, starts = np.unique(text_ids[sort_order], return_index=True)
        for text_id, rows in zip(unique_ids, np.split(sort_order, starts[1:])):
            is_excluded = np.zeros(len(texts[text_id]) + 1, bool)
            for _, start, end in excluded[text_id]:
                is_excluded[start + 1 : end + 1] = True
            allowed = rows[np.diff(is_excluded.cumsum()[char_spans[rows]])[:, 0] == 0]
            best_path = allowed[
                semi_markov.viterbi_decode(
                    token_spans[allowed],
                    kinds[allowed],
                    scores[allowed],
                    self.transitions,
                )
            ]
            predictions[text_id] = [
                (self.kinds[kinds[k]], *char_spans[k].tolist()) for k in best_path
            ]
        return predictions

    @cached_property
    def _floor(self) -> np.ndarray:
        """Per-kind pruning threshold, below which even maximal order and transition weights make no segment viable."""
        max_order_score = N_TRANSITION_FEATURES * self.weights[:N_FEATURES].max(axis=0)
        return -(
            max_order_score
            + semi_markov.max_transition_gains(self.transitions)
            + _ROUNDING_TOLERANCE
        )

    def _viable(self, chunk: Segments) -> tuple[np.ndarray, ...]:
        """Return the positions, kinds and scores of all labelled segments that can appear in an optimal labelling."""
        base_scores = self.scores(chunk.contents).take(chunk.content_of, axis=0)
        base_scores += self.scores(chunk.opening)
        end_scores = self.scores(chunk.closing)
        for end_offset, row in enumerate(base_scores):
            row += end_scores[end_offset : end_offset + len(row)]
        above_threshold = np.zeros_like(chunk.valid)
        above_threshold.flat[
            np.flatnonzero(
                base_scores > np.tile(self._floor, (base_scores.shape[1], 1))
            )
            // len(self.kinds)
        ] = True
        end_offset, first = np.nonzero(above_threshold & chunk.valid)
        last = first + end_offset
        scores = base_scores[end_offset, first] + self.scores(chunk.order(first, last))
        rows, kinds = np.nonzero(
            semi_markov.viable_segment_mask(scores, self.transitions)
        )
        return *chunk.places(first[rows], last[rows]), kinds, scores[rows, kinds]


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, `pattern_spans` (pattern matches only) and `spans` (all detections) for each input row.

    A span has `kind`, `start` and `end` (code points, end exclusive). Both arrays are sorted by kind (pattern order,
    then model order) and then by start. Model spans never overlap each other or a pattern match. Null and empty texts
    have no spans. Ties go to the labelling that ends first. There is no shuffle, so duplicate rows and null ids pass
    through, other columns may have any name, and empty input gives empty output. A task holds about a megabyte of
    text, or a single longer text, using roughly 50 bytes per character.
    """
    kinds = (*PATTERN_KINDS, *model.kinds)

    def detect_batch(texts: list[str]) -> list[list]:
        matches = list(map(pattern_spans, texts))
        combined = (
            matched + predicted
            for matched, predicted in zip(matches, model.spans_of_all(texts, matches))
        )
        return [
            matches,
            [
                sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))
                for spans in combined
            ],
        ]

    texts = docs.select("doc_id", text_of().alias("text"))
    return map_texts(
        texts,
        lambda: detect_batch,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def fit_span_model(
    labelled: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    epochs: int = 3,
    max_tokens: int = MAX_TOKENS,
) -> SpanModel:
    """Fit a model by maximum likelihood to the `spans` of about `max_examples` sentences or short passages in `text`.

    An entity has at most `max_tokens` tokens (see `pii_features`). Null spans are treated as empty. Spans that are too
    long, split a token or are not in `kinds` are ignored. A model fitted on no examples detects nothing.
    """
    kinds = tuple(kinds)
    shape = N_FEATURES + len(kinds), len(kinds)

    def compute_gradient(weights: np.ndarray, batch: _Batch) -> np.ndarray:
        model = SpanModel(kinds, weights)
        scores = model.scores(batch.features)
        marginals, expected_transitions = semi_markov.forward_backward(
            batch.sequences, batch.tokens, scores, model.transitions
        )
        errors = marginals - batch.gold
        has_error = np.abs(errors).max(axis=1) > 1e-4
        gradient = np.zeros_like(weights)
        np.add.at(
            gradient,
            batch.features[has_error],
            errors[has_error, None].astype(gradient.dtype),
        )
        gradient[N_FEATURES:] = expected_transitions - batch.meetings
        return gradient

    def fit_shard(examples: list[dict]) -> np.ndarray:
        batches = [
            batch
            for rows in batched(examples, 64)
            if len((batch := _Batch.of(rows, kinds, max_tokens)).tokens)
        ]
        return run_adagrad(
            np.zeros(shape, np.float32),
            batches,
            compute_gradient,
            epochs,
            rate=0.3,
            pull=0.01,
        )

    examples = hash_sample(
        labelled.select(text_of().alias("text"), "spans"), max_examples
    )
    return SpanModel(
        kinds,
        fit_in_shards(examples, np.zeros(shape), fit_shard).astype(np.float32),
        max_tokens,
    )


@dataclass(frozen=True)
class _Batch:
    """A training batch: candidate segments, a `gold` mask by (segment, kind) and gold transition counts, `meetings`."""

    sequences: np.ndarray
    tokens: np.ndarray
    features: np.ndarray
    gold: np.ndarray
    meetings: np.ndarray

    @classmethod
    def of(
        cls, examples: Sequence[dict], kinds: tuple[str, ...], max_tokens: int
    ) -> "_Batch":
        parts = []
        for chunk in segments([example["text"] for example in examples], max_tokens):
            end_offset, first = np.nonzero(chunk.valid)
            parts.append(
                (
                    *chunk.places(first, first + end_offset),
                    chunk.features(first, first + end_offset),
                )
            )
        text_ids, token_spans, char_spans, features = map(np.concatenate, zip(*parts))
        gold = np.zeros((len(token_spans), len(kinds)), bool)
        for text_id, example in enumerate(examples):
            example_rows = np.flatnonzero(text_ids == text_id)
            for span in filter(None, example["spans"] or []):
                matches = (
                    char_spans[example_rows] == (span["start"], span["end"])
                ).all(axis=1)
                gold[example_rows[matches]] = [kind == span["kind"] for kind in kinds]
        rows = np.flatnonzero(gold.any(axis=1))
        is_adjacent = (text_ids[rows, None] == text_ids[rows]) & (
            token_spans[rows, 1:] == token_spans[rows, 0]
        )
        return cls(
            text_ids,
            token_spans,
            features,
            gold,
            gold[rows].T @ is_adjacent.astype(int) @ gold[rows],
        )
