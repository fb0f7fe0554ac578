"""A lightweight voice activity detector for 20 ms frames, trained on segments from a larger detector."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    posexplode,
    rint,
)

from vocalog.functions.signal import power_to_db
from vocalog.functions.stretches import intervals_contain
from vocalog.functions.wav import Sound
from vocalog.models.linear import LinearModel, fit_classifier
from vocalog.operators.audio import map_audio
from vocalog.operators.frames import aggregate_speech_segments

FRAMES_PER_SECOND = 50
FEATURES = (
    "level",
    "below_peak",
    "above_floor",
    "previous_level",
    "next_level",
    "crossings",
)


def _compute_frame_stats(sound: Sound) -> dict:
    samples, sample_rate = sound
    boundaries = (
        np.arange(len(samples) * FRAMES_PER_SECOND // sample_rate + 1)
        * sample_rate
        // FRAMES_PER_SECOND
    )

    def average_per_frame(values: np.ndarray) -> np.ndarray:
        return np.diff(
            np.cumulative_sum(values, include_initial=True)[boundaries]
        ) / np.diff(boundaries).clip(1)

    zero_crossings = np.diff(samples < 0, prepend=False)
    return {
        "levels": power_to_db(average_per_frame(samples**2).clip(0)),
        "crossing_rates": average_per_frame(zero_crossings),
    }


def measure_frames(clips: DataFrame) -> DataFrame:
    """Compute per-frame `levels` (dB) and zero-crossing rates (`crossing_rates`) for clips with a `payload`."""
    return map_audio(
        clips.select("clip_id", "payload"),
        lambda sounds: [_compute_frame_stats(sound) for sound in sounds],
        "levels array<double>, crossing_rates array<double>",
    )


def _seconds_to_frame_index(seconds: Column) -> Column:
    """Return the index of the first frame whose midpoint is at or after `seconds`."""
    nearest = rint(seconds * FRAMES_PER_SECOND - 0.5)
    return nearest + ((nearest + 0.5) / FRAMES_PER_SECOND < seconds).cast("int")


def extract_frame_features(
    frame_stats: DataFrame, segments: DataFrame | None = None
) -> DataFrame:
    """Return one row per frame with the `FEATURES` columns, plus the `in_segment` label if `segments` is given."""
    level = col("level")
    frame_index = col("slice_no")
    labels = []
    if segments is not None:
        (max_frames,) = frame_stats.agg(F.max(array_size("levels"))).first()
        frame_stats = frame_stats.join(
            aggregate_speech_segments(
                segments, _seconds_to_frame_index, max_frames or 0
            ),
            "clip_id",
            "left",
        )
        labels = [intervals_contain(col("stretches"), frame_index).alias("in_segment")]
    with_level_range = frame_stats.withColumns(
        {"peak": array_max("levels"), "floor": array_min("levels")}
    )
    return with_level_range.select(
        "*", posexplode("levels").alias("slice_no", "level")
    ).select(
        "clip_id",
        "slice_no",
        *labels,
        "level",
        (col("peak") - level).alias("below_peak"),
        (level - col("floor")).alias("above_floor"),
        coalesce(get("levels", frame_index - 1), level).alias("previous_level"),
        coalesce(get("levels", frame_index + 1), level).alias("next_level"),
        get("crossing_rates", frame_index).alias("crossings"),
    )


def fit_speech_detector(frames: DataFrame) -> LinearModel:
    return fit_classifier(frames, FEATURES, "in_segment", "clip_id", balanced=True)


def detect_speech(
    frames: DataFrame, model: LinearModel, held_out: bool = False
) -> DataFrame:
    """Add a `predicted_speech` column, which is always false for an untrained model."""
    scored = frames.withColumn("_scores", model.scores("clip_id" if held_out else None))
    return scored.withColumn(
        "predicted_speech", model.likeliest(col("_scores")).eqNullSafe("true")
    ).drop("_scores")


def compute_speech_durations(predictions: DataFrame) -> DataFrame:
    seconds = count_if("predicted_speech") / FRAMES_PER_SECOND
    return predictions.groupBy("clip_id").agg(seconds.alias("speech_duration"))
