"""Resampling and level measurement for a single recording."""

import math

import numpy as np

from vocalog.functions.wav import FULL_SCALE, Sound

_QUANTIZATION_NOISE_POWER = 1 / (12 * FULL_SCALE**2)


def resampled_length(sound: Sound, target_rate: int) -> int:
    return -(-len(sound.samples) * target_rate // sound.sample_rate)


def resample(sound: Sound, target_rate: int, max_seconds: int | None = None) -> Sound:
    """Apply band-limited resampling, optionally truncating the signal to `max_seconds`."""
    length = resampled_length(sound, target_rate)
    samples = sound.samples
    if max_seconds is not None:
        length = min(length, max_seconds * target_rate)
        samples = samples[: (max_seconds + 1) * sound.sample_rate]
    if sound.sample_rate == target_rate or not length:
        return Sound(samples[:length], target_rate)
    # Keep the padding and padded length multiples of the two rates' common period to avoid a time shift.
    period = min(sound.sample_rate // math.gcd(sound.sample_rate, target_rate), 2**16)
    pad_width = period * math.ceil(128 / period)
    padded = np.pad(
        samples, (pad_width, pad_width + -len(samples) % pad_width), mode="symmetric"
    )
    ratio = target_rate / sound.sample_rate
    start = round(pad_width * ratio)
    resampled = np.fft.irfft(
        np.fft.rfft(padded), max(round(len(padded) * ratio), start + length)
    )
    return Sound(
        resampled[start : start + length] * (len(resampled) / len(padded)), target_rate
    )


def power_to_db(power: np.ndarray) -> np.ndarray:
    return 10 * np.log10(power + _QUANTIZATION_NOISE_POWER)


def levels(sound: Sound) -> dict | None:
    """Return the RMS and peak amplitude, or None for an empty signal."""
    samples = sound.samples
    return (
        {"rms": math.sqrt(np.mean(samples**2)), "peak": float(abs(samples).max())}
        if len(samples)
        else None
    )
