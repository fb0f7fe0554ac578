"""Column expressions that operate on a clip's frame arrays without exploding them into rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    flatten,
    floor,
    get,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

# Hop size and voicing threshold of the pitch tracks, and frame rate of the noise tracks.
PITCH_HOP_SECONDS = 0.01
VOICED_PERIODICITY_THRESHOLD = 0.065
NOISE_FRAMES_PER_SECOND = 16000 / 270


def is_voiced(
    periodicity: Column, threshold: float = VOICED_PERIODICITY_THRESHOLD
) -> Column:
    return coalesce(periodicity >= threshold, lit(False))


def interpolate_unvoiced(
    pitch: Column, periodicity: Column, threshold: float = VOICED_PERIODICITY_THRESHOLD
) -> Column:
    """Fill unvoiced frames by linear interpolation between the neighbouring voiced frames.

    Leading and trailing unvoiced frames take the nearest voiced value. A track with no voiced frames is unchanged.
    """
    n_frames = array_size(pitch)
    voiced_indices = array_compact(
        transform(pitch, lambda _, i: when(get(periodicity, i) >= threshold, i))
    )

    def interpolate_segment(start: Column, stop: Column) -> Column:
        """Interpolate from one voiced frame up to the next. -1 and `n_frames` are sentinels for the track's ends."""
        start_pitch = get(pitch, start).cast("double")
        stop_pitch = get(pitch, stop).cast("double")
        interpolated = transform(
            array_repeat(start_pitch, stop - start),
            lambda base, i: base + (stop_pitch - base) * i / (stop - start),
        )
        return (
            when((start < 0) & (stop == n_frames), pitch.cast("array<double>"))
            .when(start < 0, array_repeat(stop_pitch, stop))
            .when(
                (stop == n_frames) | (stop == start + 1),
                array_repeat(start_pitch, stop - start),
            )
            .otherwise(interpolated)
        )

    return flatten(
        zip_with(
            array_prepend(voiced_indices, -1),
            array_append(voiced_indices, n_frames),
            interpolate_segment,
        )
    )


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return try_divide(array_sum(values), array_size(values))


def array_sample_stddev(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation given a precomputed mean, or null for fewer than two values."""
    sum_of_squares = aggregate(
        values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return when(array_size(values) > 1, sqrt(sum_of_squares / (array_size(values) - 1)))


def noise_frame_index(seconds: Column) -> Column:
    return floor(seconds * NOISE_FRAMES_PER_SECOND)


def filter_scored_frames(track: Column, paired_track: Column) -> Column:
    """Drop frames where both tracks are 0, the noise model's sentinel for "no estimate"."""
    return F.filter(
        track, lambda value, i: (value != 0) | ~get(paired_track, i).eqNullSafe(0)
    )
