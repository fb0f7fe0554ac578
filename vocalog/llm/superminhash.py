"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys for a batch of texts."""

from collections.abc import Sequence

import numpy as np
import xxhash

from vocalog.llm.hashing import GOLDEN_RATIO_64, hash_rows, mix64

# Bounds memory use: each element in a chunk needs its own permutation of the signature slots.
_ELEMENTS_AT_ONCE = 2**15
_FRACTION_BITS = 32
_FRACTION_MASK = 2**_FRACTION_BITS - 1


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles, ignoring ASCII case.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = np.sort(
        hash_rows(
            word_hashes[offset : len(word_hashes) - width + 1 + offset]
            for offset in range(width)
        )
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def compute_signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return a signature of `size` slots per set. A slot's collision probability is the sets' Jaccard similarity.

    Each element ranks the slots with its own permutation and assigns each slot its rank plus a random fraction. Slots
    keep the minimum value. Since an element cannot rank two slots first, estimates have lower variance than MinHash.
    """
    signatures = np.full((len(sets), size), size << _FRACTION_BITS, np.int64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[chunk][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[chunk], set_ids[chunk] - first
        )
    return signatures


def compute_band_keys(values: np.ndarray, n_bands: int) -> np.ndarray:
    """Return `n_bands` LSH keys per signature, each a hash of the band's index and values."""
    bands = values.view(np.uint64).reshape(len(values), n_bands, -1)
    return hash_rows(
        [np.arange(n_bands, dtype=np.uint64), *mix64(bands).transpose(2, 0, 1)]
    ).view(np.int64)


def _update_signatures(
    values: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update `values` in place with vectorized Fisher-Yates shuffles, stopping each once it cannot lower any slot."""
    size = values.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    for rank in range(size):
        random_bits = mix64(
            elements + np.uint64(GOLDEN_RATIO_64 * (rank + 1) % 2**64)
        ).view(np.int64)
        swap_indices = (
            offsets
            + rank
            + (
                (random_bits >> _FRACTION_BITS & _FRACTION_MASK) * (size - rank)
                >> _FRACTION_BITS
            )
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            values.reshape(-1),
            set_ids * size + slots,
            (rank << _FRACTION_BITS) | (random_bits & _FRACTION_MASK),
        )
        active = (values.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        if not active.any():
            return
        if not active.all():
            elements = elements[active]
            set_ids = set_ids[active]
            offsets = offsets[active]
