"""Candidate segment enumeration and span-level feature extraction.

A token is a run of letters and digits, or any other single character except a space or tab. A segment is any sequence
of up to `max_tokens` consecutive tokens within a text.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from vocalog.llm.hashing import GOLDEN_RATIO_64, hash_rows
from vocalog.llm.pii_patterns import luhn_sum

MAX_TOKENS = 16
N_FEATURES = 2**16
N_TRANSITION_FEATURES = 3

_DIGITS = re.compile("[0-9]+")
_HEX = re.compile("[0-9a-fA-F]+")
# Token classes: digits, lowercase, title case, uppercase, hexadecimal, mixed, and significant punctuation.
_TOKEN_CLASSES = "daTUhm.,:-@/()+\n\"'=_[]"
_CONTEXT_TOKENS = 3
_COUNT_BITS = 6
_STARTS_AT_ONCE = 2048
_LONG_WORD_LENGTH = 16
_BLANK = 1
_IN_WORDS = 2
_NO_LETTER = 4
_UPPER = 8
_LOWER = 16


class Segments:
    """A batch of segments starting in one token range, stored as a grid with a row per length and a column per start.

    Shared features are stored once: `opening` per first token, `closing` per last token, and `contents` per distinct
    segment composition, indexed by the `content_of` grid. `valid` is false for cells that extend past their text.
    For each token, `owner` is its text's index, `position` its index in that text, and `characters` its offsets.
    """

    def __init__(
        self,
        token_attrs: np.ndarray,
        text_idx: np.ndarray,
        position: np.ndarray,
        ends: np.ndarray,
        max_tokens: int,
    ) -> None:
        """`token_attrs` has a row per attribute and `_CONTEXT_TOKENS` more tokens per side than the other arrays."""
        (
            word,
            shape,
            kind,
            digits,
            letters,
            luhn,
            shifted_luhn,
            length,
            leading_space,
        ) = token_attrs
        spaced = (
            (leading_space > 0) | (length == 0) | (np.roll(length, 1) == 0)
        ).astype(np.uint64)
        self._word = word
        self._shape = shape
        self._kind = kind
        self._spaced = spaced
        self._n_starts = len(text_idx) - max_tokens + 1

        def at(values: np.ndarray, offset: int = 0) -> np.ndarray:
            return values[_CONTEXT_TOKENS + offset :][: len(text_idx)]

        self.owner, self.position = text_idx, position
        self.characters = np.stack([ends - at(length).astype(np.int64), ends], axis=1)
        self.valid = self._total(length == 0) == 0
        self.opening = _hash_features(
            "opening",
            [at(word)],
            [at(shape)],
            [at(word, -1)],
            [at(word, -2)],
            [at(word, -3)],
            [at(kind, -1), at(spaced), at(spaced, -1)],
            [at(kind, -2), at(kind, -1), at(spaced), at(kind)],
        )[: self._n_starts]
        self.closing = _hash_features(
            "closing",
            [at(word)],
            [
                ((at(word) == at(word, -1)) | (at(word) == at(word, 1))).astype(
                    np.uint64
                )
            ],
            [at(shape)],
            [at(word, 1)],
            [at(kind, 1), at(spaced, 1), at(spaced, 2)],
            [at(kind), at(kind, 1), at(spaced, 1), at(kind, 2)],
        )
        self.content_of, self.contents = self._contents(
            digits, letters, luhn, shifted_luhn
        )

    def order(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the `N_TRANSITION_FEATURES` token-order features of the segments from `first` to `last`."""
        first, last = first + _CONTEXT_TOKENS, last + _CONTEXT_TOKENS
        powers, inverses = (
            np.full(
                len(self._word), pow(GOLDEN_RATIO_64, k, 2**64), np.uint64
            ).cumprod()
            for k in (1, -1)
        )

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            prefix_hashes = (hash_rows([values, self._spaced]) * powers).cumsum()
            return (prefix_hashes[last] - prefix_hashes[first]) * inverses[
                first
            ] + values[first]

        shape_hashes = hash_sequence(self._shape)
        return _hash_features(
            "order",
            [shape_hashes],
            [hash_sequence(self._kind)],
            [shape_hashes, self._word[first]],
        )

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return all features of the segments from `first` to `last`."""
        content_features = self.contents[self.content_of[last - first, first]]
        return np.hstack(
            [
                content_features,
                self.opening[first],
                self.closing[last],
                self.order(first, last),
            ]
        )

    def places(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's text index, token span and character span. Span ends are exclusive."""
        token_spans = np.stack([self.position[first], self.position[last] + 1], axis=1)
        return (
            self.owner[first],
            token_spans,
            np.stack([self.characters[first, 0], self.characters[last, 1]], axis=1),
        )

    def _final(self, values: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            values[_CONTEXT_TOKENS:-_CONTEXT_TOKENS], self._n_starts
        )

    def _total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = values.cumsum(dtype=np.int32)
        return (
            self._final(prefix_sums)
            - prefix_sums[_CONTEXT_TOKENS - 1 :][: self._n_starts]
        )

    def _contents(
        self,
        digits: np.ndarray,
        letters: np.ndarray,
        luhn: np.ndarray,
        shifted_luhn: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        n_digits = np.minimum(self._total(digits), 30)
        n_letters = np.minimum(self._total(letters), 3)
        is_card_number = (n_digits >= 13) & (n_digits <= 19) & (n_letters == 0)
        if is_card_number.any():
            is_odd = digits.cumsum() % 2 == 1
            sums = self._total(np.where(is_odd, luhn, shifted_luhn)), self._total(
                np.where(is_odd, shifted_luhn, luhn)
            )
            is_card_number &= np.where(self._final(is_odd), *sums) % 10 == 0
        space_counts = self._total(self._spaced)
        last_token_offsets = np.arange(len(space_counts), dtype=np.int32)[:, None]
        counts = (
            last_token_offsets,
            n_digits,
            n_letters,
            is_card_number,
            space_counts - space_counts[0],
        )
        shifts = range(0, len(counts) * _COUNT_BITS, _COUNT_BITS)
        packed = np.stack(
            list(accumulate(self._final(self._kind << shifts.stop), np.bitwise_or))
        ).view(np.int64)
        packed |= sum(
            values << np.int32(shift) for values, shift in zip(counts, shifts)
        )
        content_idx, uniques = pd.factorize(packed.ravel().view(np.uint64))
        kind_mask = uniques >> shifts.stop
        n_tokens, n_digits, n_letters, is_card_number, n_spaces = (
            uniques >> k & 2**_COUNT_BITS - 1 for k in shifts
        )
        return content_idx.reshape(packed.shape), _hash_features(
            "contents",
            [n_tokens],
            [kind_mask],
            [kind_mask, n_tokens],
            [n_digits, n_letters],
            [is_card_number],
            [is_card_number, n_digits],
            [n_spaces, kind_mask],
        )


def segments(texts: Sequence[str], max_tokens: int = MAX_TOKENS) -> Iterator[Segments]:
    """Yield all segments of the full texts in bounded-size batches. Empty padding tokens separate the texts."""
    if not 0 < max_tokens <= 2**_COUNT_BITS:
        raise ValueError(f"max_tokens must be from 1 to {2**_COUNT_BITS}")
    token_attrs, ends = _tokenize(" ".join(texts) + " ")
    char_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    token_text_idx = np.searchsorted(char_offsets, ends) - 1
    token_offsets = np.searchsorted(ends, char_offsets)
    text_starts = token_offsets + _CONTEXT_TOKENS * np.arange(1, len(char_offsets) + 1)
    padded_idx = np.arange(len(ends)) + _CONTEXT_TOKENS * (token_text_idx + 1)
    padded = np.zeros(
        (len(token_attrs) + 1, text_starts[-1] + max_tokens + _CONTEXT_TOKENS),
        np.uint32,
    )
    padded[:-1, padded_idx], padded[-1, padded_idx] = (
        token_attrs,
        ends - char_offsets[token_text_idx],
    )
    for start in range(_CONTEXT_TOKENS, text_starts[-1], _STARTS_AT_ONCE):
        stop = min(start + _STARTS_AT_ONCE, text_starts[-1]) + max_tokens - 1
        idx = np.arange(start, stop)
        text_idx = np.searchsorted(text_starts, idx, "right") - 1
        attrs = padded[:-1, start - _CONTEXT_TOKENS : stop + _CONTEXT_TOKENS].astype(
            np.uint64
        )
        yield Segments(
            attrs,
            text_idx,
            idx - text_starts[text_idx],
            padded[-1, start:stop].astype(np.int64),
            max_tokens,
        )


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return token attributes (a row per `_token_attributes` field, plus a leading-space flag) and end offsets.

    `text` must end in a space or tab. Most tokens are short words or single characters, vectorised over code points.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    present = np.bincount(code_points) > 0
    chars = list(map(chr, np.flatnonzero(present)))
    char_ids = (present.cumsum(dtype=np.int32) - 1).take(code_points)
    flags = np.array(list(map(_char_flags, chars)), np.uint8).take(char_ids)
    continues_word = flags & np.roll(flags, 1) & _IN_WORDS > 0
    non_blank = flags != _BLANK
    starts = np.flatnonzero(non_blank & ~continues_word)
    ends = np.flatnonzero(non_blank & ~np.roll(continues_word, -1)) + 1

    first_flags = flags[starts]
    rest_flags = np.bitwise_or.reduceat(flags * continues_word, starts)
    is_word = first_flags & _IN_WORDS > 0
    is_title = first_flags & ~rest_flags & _UPPER > 0
    case = np.where(
        is_title,
        0,
        np.where((first_flags | rest_flags) & (_UPPER | _LOWER) == _UPPER, 1, 2),
    )
    attr_lookup = np.array(
        [(*_token_attributes(token), 0) for token in (*chars, "Aa", "AA", "aa")],
        np.uint32,
    )
    attrs = attr_lookup.T.take(
        np.where(is_word, len(chars) + case, char_ids[starts]), axis=1
    )
    powers, inverses = (
        np.full(len(code_points), pow(GOLDEN_RATIO_64, k, 2**32), np.uint32).cumprod(
            dtype=np.uint32
        )
        for k in (1, -1)
    )
    attrs[0] = (
        np.add.reduceat(
            attr_lookup[:, 0].take(char_ids) * powers, starts, dtype=np.uint32
        )
        * inverses[starts]
    )
    attrs[4], attrs[7], attrs[8] = (
        (ends - starts) * is_word,
        ends - starts,
        ~non_blank[starts - 1],
    )

    fallback_idx = np.flatnonzero(
        ((first_flags | rest_flags) & _NO_LETTER > 0)
        | (ends - starts >= _LONG_WORD_LENGTH)
    )
    bounds = zip(starts[fallback_idx].tolist(), ends[fallback_idx].tolist())
    get_attrs = cache(_token_attributes)
    attrs[:-1, fallback_idx] = np.reshape(
        [get_attrs(text[start:end]) for start, end in bounds], (-1, len(attrs) - 1)
    ).T
    return attrs, ends


def _char_flags(sign: str) -> int:
    if not sign.isalnum():
        return _BLANK * (sign in " \t")
    return (
        _IN_WORDS
        | _NO_LETTER * (not sign.isalpha())
        | _UPPER * sign.istitle()
        | _LOWER * sign.islower()
    )


def _token_attributes(token: str) -> tuple[int, ...]:
    """Return the word and shape hashes, class bit, digit and letter counts, plain and shifted Luhn sums, and length."""
    if token in (" ", "\t"):
        return (0,) * 8
    digits, luhn_sums = "", (0, 0)
    word = token.lower() if len(token) < _LONG_WORD_LENGTH else token[:4] + "*"
    if token.isalpha():
        is_title = token[0].istitle() and not any(map(str.istitle, token[1:]))
        kind = "T" if is_title else "U" if token.isupper() else "a"
        length_bin = min(len(token) // _LONG_WORD_LENGTH, 2)
    elif not token.isalnum():
        kind, length_bin = token, 0
    else:
        digits = "".join(_DIGITS.findall(token))
        word = _DIGITS.sub("0", word)
        if digits == token:
            kind, length_bin = "d", min(len(token), 20)
            luhn_sums = (
                (luhn_sum(digits), luhn_sum(digits + "0"))
                if length_bin < 20
                else luhn_sums
            )
        else:
            kind = "h" if _HEX.fullmatch(token) else "m"
            length_bin = min(len(token) // 8, 4)
    n_letters = len(token) - len(digits) if token.isalnum() else 0
    hashes = zlib.crc32(word.encode()), zlib.crc32(f"{kind}{length_bin}".encode())
    return (
        *hashes,
        2 << _TOKEN_CLASSES.find(kind) + 1,
        len(digits),
        n_letters,
        *luhn_sums,
        len(token),
    )


def _hash_features(namespace: str, *templates: list[np.ndarray]) -> np.ndarray:
    """Hash features to row indices of the weight matrix, with one column per template."""
    seeds = np.arange(len(templates), dtype=np.uint64)[:, None] + zlib.crc32(
        namespace.encode()
    )
    hashes = [
        hash_rows([seed, *parts]) for seed, parts in zip(hash_rows([seeds]), templates)
    ]
    return (np.stack(hashes, axis=1) % N_FEATURES).astype(np.int32)
