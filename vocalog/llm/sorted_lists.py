"""The threshold algorithm (Fagin, Lotem and Naor, 2003) for top-k integer inner product search over a vector block."""

from typing import NamedTuple

import numpy as np

_INITIAL_DEPTH = 8
_DEPTH_GROWTH = 4


class SearchResult(NamedTuple):
    """The top-k rows for each score window, and the number of rows scored during the search."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


class SortedListIndex:
    """An index of rows sorted by their value in each dimension, in both descending and ascending order.

    `max_weight` is the maximum L1 norm of any anchor vector that will be queried.
    """

    def __init__(self, vectors: np.ndarray, max_weight: int) -> None:
        # Float multiplication is fastest, and is exact as long as every sum fits in the mantissa.
        score_bound = max(int(abs(vectors).max()), 1) * max(max_weight, 1)
        self._vectors = vectors.astype(
            np.float32
            if score_bound < 2**24
            else np.float64 if score_bound < 2**53 else object
        )
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending[:, ::-1], ascending])

    def best(
        self,
        anchor: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        excluded: np.ndarray,
    ) -> SearchResult:
        """Return the top `k` rows in each score window [`min_scores`, `max_scores`], skipping `excluded` rows.

        Lists are scanned in descending order where the anchor is positive and ascending order where it is negative,
        and each new row is scored. The threshold, the dot product of the anchor with the last values read, is an upper
        bound on the score of any unseen row. The search stops once it is strictly below every window's kth score (or
        its lower bound, if the window has fewer than `k` rows), so ties always go to the lowest row index.
        """
        anchor = anchor.astype(self._vectors.dtype)
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, int)
        directions = (anchor[dimensions] < 0).astype(int)
        unseen, n_scored, depth = ~excluded, 0, 0
        rows = np.empty(0, int)
        scores = np.empty(0, np.int64)
        cutoffs = min_scores
        while True:
            next_depth = max(depth * _DEPTH_GROWTH, _INITIAL_DEPTH)
            scanned_rows = self._lists[directions, dimensions, depth:next_depth]
            depth = next_depth
            is_scanned = np.zeros_like(unseen)
            is_scanned[scanned_rows.ravel()] = True
            new_rows = np.flatnonzero(is_scanned & unseen)
            unseen &= ~is_scanned
            n_scored += len(new_rows)

            new_scores = (self._vectors.take(new_rows, axis=0) @ anchor).astype(
                np.int64
            )
            is_candidate = new_scores >= cutoffs.min()
            rows = np.concatenate([rows, new_rows[is_candidate]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            order = np.lexsort((rows, -scores))
            rows, scores = rows[order], scores[order]
            in_window = (scores >= min_scores[:, None]) & (
                scores <= max_scores[:, None]
            )
            ranks = in_window.cumsum(axis=1) * in_window
            full_windows, kth_indices = np.nonzero(ranks == k)
            cutoffs = min_scores.copy()
            cutoffs[full_windows] = scores[kth_indices]

            threshold = int(
                self._vectors[scanned_rows[:, -1], dimensions] @ anchor[dimensions]
            )
            if threshold < int(cutoffs.min()) or not unseen.any():
                windows, selected = np.nonzero(in_window & (ranks <= k))
                return SearchResult(windows, rows[selected], scores[selected], n_scored)
