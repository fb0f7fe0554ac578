"""Annotate clips with the continuous measures that tagging converts to keywords."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vocalog.operators.audio import AudioSource, inspect_audio
from vocalog.operators.columns import rename, require_columns
from vocalog.operators.frames import compute_clip_measures
from vocalog.operators.phonemes import (
    phoneme_rate_over_audio,
    phoneme_rate_over_speech,
    with_phonemes,
)


def annotate(
    clips: DataFrame,
    tracks: DataFrame | None,
    segments: DataFrame | None,
    lexicon: DataFrame,
    *,
    store: AudioSource | None = None,
    audio_column: str = "audio",
    text_column: str = "text",
    with_quality: bool = True,
) -> DataFrame:
    """Return one row per clip with its speaking rate and any pitch, noise, reverberation and quality from `tracks`.

    The text column is renamed to `text` and the audio column is dropped. Other columns are preserved, except measures
    from a previous annotation. Statistics with no frames are null. With `segments`, the rate is based on the speech
    duration and the audio is never read. Otherwise it is based on the recording's `duration`, which requires `store`,
    and `audio_status` gives the reason for a missing duration.
    """
    require_columns(clips, ["clip_id"], "Annotation")
    renamed = rename(clips, {audio_column: "audio", text_column: "text"})
    measure_dfs = compute_acoustic_measures(
        renamed, tracks, segments, store, with_quality
    )
    base_df = renamed.drop(
        "audio",
        *(
            name
            for measure_df in measure_dfs
            for name in measure_df.columns
            if name != "clip_id"
        ),
    )
    phonemized = with_phonemes(base_df, lexicon, "clip_id").drop("n_words", "n_unknown")
    return with_speaking_rate(
        join_measures(phonemized, measure_dfs), over_speech=segments is not None
    )


def compute_acoustic_measures(
    clips: DataFrame,
    tracks: DataFrame | None,
    segments: DataFrame | None,
    store: AudioSource | None,
    with_quality: bool = True,
) -> list[DataFrame]:
    """Return the measures derived from the audio rather than the transcript, as DataFrames keyed by `clip_id`."""
    measure_dfs = []
    if tracks is not None or segments is not None:
        tracks = clips.select("clip_id").limit(0) if tracks is None else tracks
        measure_dfs.append(compute_clip_measures(tracks, segments, with_quality))
    if segments is None:
        if store is None:
            raise ValueError(
                "Annotating without voice segments needs the store of the recordings"
            )
        measure_dfs.append(get_audio_durations(clips, store))
    return measure_dfs


def join_measures(df: DataFrame, measure_dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, measure_df: acc.join(measure_df, "clip_id", "left"), measure_dfs, df
    )


def with_speaking_rate(df: DataFrame, over_speech: bool) -> DataFrame:
    """Add `speaking_rate` in phonemes per second.

    Uses `speech_duration` (with nulls replaced by 0) if `over_speech` is set, and the full `duration` otherwise.
    """
    if not over_speech:
        return df.withColumn(
            "speaking_rate", phoneme_rate_over_audio("phonemes", "duration")
        )
    filled = df.withColumn("speech_duration", coalesce("speech_duration", lit(0.0)))
    return filled.withColumn(
        "speaking_rate", phoneme_rate_over_speech("phonemes", "speech_duration")
    )


def get_audio_durations(clips: DataFrame, store: AudioSource) -> DataFrame:
    inspected = inspect_audio(clips.select("clip_id", "audio"), store)
    return inspected.select("clip_id", col("status").alias("audio_status"), "duration")
