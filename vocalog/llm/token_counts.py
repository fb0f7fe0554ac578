"""Count tokens under a unigram vocabulary, using a Viterbi search that does not materialize the tokens."""

import math
from itertools import groupby

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from vocalog.llm.batches import map_texts
from vocalog.llm.documents import text_of
from vocalog.llm.pieces import SegmentCache, Vocabulary

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Return `doc_id` and the full text's `n_tokens` for each input row, excluding BOS and EOS tokens.

    The pieces and scores of the SentencePiece `model` are treated as a unigram vocabulary, regardless of its model
    type. Each text is segmented to maximize the total score, summed in double precision. Ties go to the longer final
    piece. Unknown characters count as one token per byte if the model has byte pieces, otherwise as one token per run.

    Null and empty texts have zero tokens. There is no shuffle: duplicate rows and null ids pass through, and empty
    input gives empty output. Other columns are not read, so their names cannot collide. Very long texts are not
    truncated, and memory use is linear in text length.
    """
    texts = docs.select("doc_id", text_of().alias("text"))
    return map_texts(texts, lambda: UnigramCounter(model).columns, "n_tokens long")


class UnigramCounter:
    """A unigram token counter, created once per task."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary = Vocabulary(model)
        scores = self.vocabulary.scores
        self._alphabet = set("".join(scores))
        self._matcher = ahocorasick.Automaton()
        for character in self._alphabet - scores.keys():
            n_tokens = len(self.vocabulary.unknown_ids(character))
            self._matcher.add_word(
                character, (1, min(scores.values()) - UNKNOWN_PENALTY, n_tokens)
            )
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1))
        self._matcher.make_automaton()
        self._known = SegmentCache(self._count)

    def columns(self, texts: list[str]) -> list[np.ndarray]:
        segments, segment_ids, offsets = self.vocabulary.segments(texts)
        counts = np.fromiter(
            map(self._known.__getitem__, segments), np.int64, len(segments)
        )
        return [np.diff(np.append(0, counts[segment_ids].cumsum())[offsets])]

    def _count(self, segment: str) -> int:
        """Count a segment's tokens, splitting at out-of-vocabulary characters since no piece can span them."""
        if self._alphabet.issuperset(segment):
            return self._best_path_length(segment)
        runs = [
            (is_known, "".join(run))
            for is_known, run in groupby(segment, self._alphabet.__contains__)
        ]
        return sum(
            self._count(run) if is_known else len(self.vocabulary.unknown_ids(run))
            for is_known, run in runs
        )

    def _best_path_length(self, segment: str) -> int:
        """Return the number of tokens on the Viterbi path.

        Matches arrive by ascending end position, then longest first, so only a strictly higher score replaces a path.
        """
        # Both lists are indexed by a path's last character, so the empty path has index -1.
        best_scores = [-math.inf] * len(segment) + [0.0]
        n_tokens = [0] * (len(segment) + 1)
        for end, (length, score, n_added) in self._matcher.iter(segment):
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], n_tokens[end] = (
                    path_score,
                    n_tokens[end - length] + n_added,
                )
        return n_tokens[len(segment) - 1]
