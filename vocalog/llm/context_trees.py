"""Static byte-level context trees and their code lengths (PPM, method C with exclusions; Moffat, 1990).

A gram is a byte plus its context (the preceding bytes), packed into one integer with the last byte least significant.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class TreeLevel:
    """The context tree nodes at one depth: sorted `grams` with `counts`, and statistics for their `contexts`.

    `excluded` is the total count of a context's symbols in the next shorter context. An escape rules those symbols
    out, so this count is subtracted from the shorter context's total.
    """

    depth: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    excluded: np.ndarray

    def counts_of(self, grams: np.ndarray) -> np.ndarray:
        """Return the count of each longer gram's suffix at this level, or 0 if the suffix is unseen."""
        node_indices, is_seen = find(self.grams, grams & gram_mask(self.depth))
        return self.counts[node_indices] * is_seen


def gram_mask(depth: int) -> int:
    """Return the bit mask for a gram with `depth` bytes of context."""
    return 256 ** (depth + 1) - 1


def build_context_tree(
    nodes: pd.DataFrame, base_levels: Sequence[TreeLevel] = ()
) -> list[TreeLevel]:
    """Return `base_levels` followed by the levels built from `nodes` (`depth`, `gram`, `n`), by increasing depth.

    Each context must include all of its symbols, and its next shorter context must be in `nodes` or `base_levels`.
    """
    levels = list(base_levels)
    for depth, level_nodes in nodes.sort_values("gram").groupby("depth"):
        grams, counts = level_nodes["gram"].to_numpy(), level_nodes["n"].to_numpy()
        contexts, starts, n_symbols = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        suffix_counts = sum(
            level.counts_of(grams) for level in levels if level.depth == depth - 1
        )
        # The empty context backs off to a uniform model, where each of the 256 bytes has a count of 1.
        excluded = np.add.reduceat(suffix_counts, starts) if depth else n_symbols
        levels.append(
            TreeLevel(
                int(depth),
                grams,
                counts,
                contexts,
                np.add.reduceat(counts, starts),
                n_symbols,
                excluded,
            )
        )
    return levels


def gram_code_lengths(grams: np.ndarray, tree: Sequence[TreeLevel]) -> np.ndarray:
    """Return each gram's code length in bits, escaping from the longest known context until one contains the byte."""
    bits = np.zeros(len(grams))
    excluded = 0
    pending = np.arange(len(grams))
    for level in reversed(tree):
        suffixes = grams[pending] & gram_mask(level.depth)
        context, is_known = find(level.contexts, suffixes >> 8)
        node, is_seen = find(level.grams, suffixes)
        escapes = level.n_symbols[context]
        inverse_prob = (level.totals[context] - excluded + escapes) / np.where(
            is_seen, level.counts[node], escapes
        )
        bits[pending] += np.log2(np.where(is_known, inverse_prob, 1))
        excluded = np.where(is_known, level.excluded[context], excluded)[~is_seen]
        pending = pending[~is_seen]
    bits[pending] += np.log2(256 - excluded)
    return bits


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the non-empty `sorted_values`, returning an in-bounds index and a found flag for each target."""
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets
