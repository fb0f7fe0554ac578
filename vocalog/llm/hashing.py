"""Hash functions for uint64 NumPy arrays that are deterministic across processes."""

from collections.abc import Iterable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer that decorrelates similar inputs."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per row of the given columns. The hash depends on column order."""
    combined = 0
    for column in columns:
        combined = combined * GOLDEN_RATIO_64 + column
    return mix64(combined)
