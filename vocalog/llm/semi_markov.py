"""Inference in a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into typed segments and single outside tokens. Its score is the sum of its
segments' scores, plus a transition weight wherever one segment directly follows another. Outside tokens score 0.
"""

from bisect import bisect_left, bisect_right

import numpy as np


def viable_segment_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the (segment, type) pairs that could outscore outside tokens. The rest are safe to prune."""
    return scores + max_transition_gains(transitions) > 0


def max_transition_gains(transitions: np.ndarray) -> np.ndarray:
    """Return, per type, the maximum score that incoming and outgoing transitions can add to a segment."""
    gains = transitions.clip(min=0)
    return gains.max(axis=0) + gains.max(axis=1)


def viterbi_decode(
    spans: np.ndarray, types: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[int]:
    """Return the indices of the typed segments in the highest-scoring labelling, breaking ties by earliest end."""
    order = np.argsort(spans[:, 1], kind="stable")
    (starts, ends), types, scores = (
        spans[order].T.tolist(),
        types[order],
        scores[order].tolist(),
    )
    # path_scores[k] is the best score ending with segment k; prefix_best[k] is the best (score, segment) before k.
    path_scores = []
    backpointers = []
    prefix_best = [(0.0, None)]
    for k, start in enumerate(starts):
        adjacent = range(bisect_left(ends, start), bisect_right(ends, start))
        candidates = [
            prefix_best[adjacent.start],
            *((path_scores[j] + transitions[types[j], types[k]], j) for j in adjacent),
        ]
        best_score, predecessor = max(candidates, key=lambda candidate: candidate[0])
        path_scores.append(best_score + scores[k])
        backpointers.append(predecessor)
        prefix_best.append(
            (path_scores[k], k)
            if path_scores[k] > prefix_best[k][0]
            else prefix_best[k]
        )
    best_path, k = [], prefix_best[-1][1]
    while k is not None:
        best_path.append(int(order[k]))
        k = backpointers[k]
    return best_path[::-1]


def forward_backward(
    sequence_ids: np.ndarray,
    spans: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute (segment, type) marginal probabilities and expected transition counts for a batch of sequences."""
    n_tokens = spans[:, 1].max()
    # Label 0 is the outside token.
    weights = np.pad(transitions, (1, 0))
    alpha_end, alpha_start = _forward(sequence_ids, spans, scores, weights, n_tokens)
    reversed_spans = n_tokens - spans[:, ::-1]
    beta_start, beta_end = (
        arr[::-1]
        for arr in _forward(sequence_ids, reversed_spans, scores, weights.T, n_tokens)
    )
    log_z = alpha_start[-1, :, :1]
    segment_scores = (
        alpha_start[spans[:, 0], sequence_ids, 1:]
        + scores
        + beta_end[spans[:, 1], sequence_ids, 1:]
    )
    transition_log_probs = (
        (alpha_end - log_z)[..., 1:, None] + transitions + beta_start[..., None, 1:]
    )
    return np.exp(segment_scores - log_z[sequence_ids]), np.exp(
        transition_log_probs
    ).sum(axis=(0, 1))


def _forward(
    sequence_ids: np.ndarray,
    spans: np.ndarray,
    scores: np.ndarray,
    weights: np.ndarray,
    n_tokens: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return log forward scores for ending in and transitioning into a label, indexed by (position, sequence, label)."""
    alpha_end = np.full((n_tokens + 1, sequence_ids.max() + 1, len(weights)), -np.inf)
    alpha_start = np.empty_like(alpha_end)
    exp_weights = np.exp(weights)
    idx_by_end = np.split(
        np.argsort(spans[:, 1]),
        np.bincount(spans[:, 1], minlength=n_tokens + 1).cumsum()[:-1],
    )
    for position, idx in enumerate(idx_by_end):
        alpha_end[position, :, 0] = alpha_start[position - 1, :, 0] if position else 0
        seq_idx = sequence_ids[idx]
        np.logaddexp.at(
            alpha_end[position, :, 1:],
            seq_idx,
            alpha_start[spans[idx, 0], seq_idx, 1:] + scores[idx],
        )
        max_score = alpha_end[position].max(axis=1, keepdims=True)
        alpha_start[position] = max_score + np.log(
            np.exp(alpha_end[position] - max_score) @ exp_weights
        )
    return alpha_end, alpha_start
