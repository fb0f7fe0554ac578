"""Word-level sparse suffix trees (Kärkkäinen and Ukkonen, 1996): suffix sampling and per-group tree construction.

Each word window has one anchor, its minimizer: the leftmost n-gram of length `anchor_words` with the smallest hash.
The anchor depends only on the window's words, so it has the same offset in every copy, and a tree of the suffixes
starting at anchors finds every repeated window. Adjacent windows usually share an anchor and form one span.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from vocalog.llm.hashing import GOLDEN_RATIO_64, mix64

_WINDOW_BATCH_SIZE = 2**16
_SENTINEL_WORD_ID = -1


def stretches(
    words: Sequence[bytes], window: int, anchor_words: int
) -> Iterator[np.ndarray]:
    """Yield a text's spans in batches, as arrays with rows for anchor hash, start, window count and anchor offset."""
    powers = np.full(anchor_words, GOLDEN_RATIO_64, np.uint64).cumprod()
    for batch_start in range(0, len(words) - window + 1, _WINDOW_BATCH_SIZE):
        batch = words[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
        hashes = mix64(
            np.correlate(
                np.fromiter(map(zlib.crc32, batch), np.uint64, len(batch)), powers
            )
        )
        offsets = sliding_window_view(hashes, window - anchor_words + 1).argmin(axis=1)
        anchors, starts, n_windows = np.unique(
            np.arange(len(offsets)) + offsets, return_index=True, return_counts=True
        )
        yield np.stack(
            [
                hashes[anchors].view(np.int64),
                batch_start + starts,
                n_windows,
                offsets[starts],
            ]
        )


class SuffixTree:
    """A compact trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node of depth d is a maximal run of leaves in which adjacent leaves have an LCP of at least d.
    """

    def __init__(self, suffixes: pa.Array, backwards: bool = False) -> None:
        """Build the tree. Each word in `suffixes` must be followed by one space. Words are compared bytewise."""
        words = pc.split_pattern(suffixes, " ")
        self.lengths = pc.list_value_length(words).to_numpy() - 1
        flat_words = pc.list_flatten(words)
        word_ids = (
            flat_words.filter(pc.not_equal(flat_words, ""))
            .dictionary_encode()
            .indices.to_numpy()
        )
        step = -1 if backwards else 1
        paths = np.full(
            (len(suffixes), self.lengths.max() + 1), _SENTINEL_WORD_ID, np.int32
        )
        paths[::step][np.arange(paths.shape[1]) < self.lengths[::step, None]] = (
            word_ids[::step]
        )

        self._leaves = np.argsort(paths.view(f"V{paths[0].nbytes}").ravel())
        paths = paths[self._leaves]
        mismatches = (paths[1:] != paths[:-1]) | (paths[1:] == _SENTINEL_WORD_ID)
        self._branch_depths = np.concatenate([[0], mismatches.argmax(axis=1)])

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each suffix's shallowest ancestor at `depth` or deeper, or of its leaf if there is none."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def min_doc_ids_per_window(
    suffixes: pa.Array, left_contexts: pa.Array, doc_ids: np.ndarray, window: int
) -> pa.ListArray:
    """For each window of each span, return the minimum document id among all spans containing that window.

    A span is its left context followed by its suffix. Suffixes under an internal node of depth d share d words, and the
    match extends left as far as their contexts share an ending. A window matches when the two parts together cover it.
    """
    suffix_tree = SuffixTree(suffixes)
    context_tree = SuffixTree(left_contexts, backwards=True)
    offsets = np.arange(context_tree.lengths.max(), -1, -1)
    min_doc_ids = np.empty((len(doc_ids), len(offsets)), np.int64)
    for column, offset in enumerate(offsets):
        group_ids = suffix_tree.nodes(window - offset) * (
            len(doc_ids) + 1
        ) + context_tree.nodes(offset)
        unique_groups, group_ids = np.unique(group_ids, return_inverse=True)
        group_min = np.full(len(unique_groups), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids, doc_ids)
        min_doc_ids[:, column] = group_min[group_ids]
    in_span = (offsets <= context_tree.lengths[:, None]) & (
        window - offsets <= suffix_tree.lengths[:, None]
    )
    return pa.ListArray.from_arrays(
        np.concatenate([[0], in_span.sum(axis=1).cumsum()]).astype(np.int32),
        min_doc_ids[in_span],
    )
