"""Aggregation of frame-level model output into per-clip measures.

Scorers may emit duplicate rows; every operator here counts duplicates only once.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import permutations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from vocalog.functions import contours, stretches
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.ranking import with_running_aggregate

N_STEMS = 4
VOCALS_STEM_INDEX = 3
N_CHANNELS = 2

_QUALITY_SCORE_COLUMNS = {"stoi": "stoi", "sdr": "si_sdr", "pesq": "pesq"}


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.select("clip_id", "seg_no", "seg_start", "seg_end").distinct()


def sum_segment_durations(segments: DataFrame) -> DataFrame:
    """Sum each clip's segment durations as `speech_duration`; overlaps are double-counted."""
    speech_duration = F.sum(col("seg_end") - col("seg_start")).alias("speech_duration")
    return _deduplicate_segments(segments).groupBy("clip_id").agg(speech_duration)


def aggregate_speech_segments(
    segments: DataFrame, to_frame_index: Callable[[Column], Column], max_frames: int
) -> DataFrame:
    """Return each clip's total segment duration as `speech_duration` and its merged frame intervals as `stretches`.

    Segments that start in the same frame are merged first, and frame indices are capped at `max_frames`, the
    length of the longest track. This bounds the collected arrays by track length, regardless of segment count.
    """
    start, end = (
        least(to_frame_index(col(name)), lit(max_frames)).cast("int")
        for name in ("seg_start", "seg_end")
    )
    clips = (
        _deduplicate_segments(segments)
        .groupBy("clip_id", start.alias("start"))
        .agg(
            F.max(end).alias("end"),
            F.sum(col("seg_end") - col("seg_start")).alias("seconds"),
        )
        .groupBy("clip_id")
        .agg(
            F.sum("seconds").alias("speech_duration"),
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("end")).alias("ends"),
        )
    )
    merged_intervals = stretches.merge(col("starts"), col("ends"))
    return clips.select(
        "clip_id", "speech_duration", merged_intervals.alias("stretches")
    )


def compute_speech_coverage(durations: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute how much of each clip's `duration` is covered by detected speech and how much is silence.

    Segments are ordered by start time, and each adds only the part beyond the maximum end of the preceding ones.
    """
    clips = measured(
        durations.select("clip_id", col("duration").alias("audio_duration"))
    )
    start = col("seg_start")
    end = col("seg_end")
    duration = col("audio_duration")
    running_max_df = with_running_aggregate(
        _deduplicate_segments(segments),
        ["clip_id"],
        ["seg_start", "seg_no"],
        F.max,
        greatest,
        end,
    )

    def sum_covered_duration(end_time: Column) -> Column:
        return F.sum(greatest(end_time - greatest(start, "before"), lit(0.0)))

    totals = (
        lookup_join(running_max_df, clips, ["clip_id"], "inner", spread_by="seg_no")
        .groupBy("clip_id")
        .agg(
            count("*").alias("n_segments"),
            F.sum(end - start).alias("speech_duration"),
            sum_covered_duration(end).alias("covered_duration"),
            sum_covered_duration(least(end, duration)).alias("covered_audio"),
        )
    )
    silence = greatest(duration - zeroifnull("covered_audio"), lit(0.0))
    return clips.rows.join(totals, "clip_id", "left").select(
        "clip_id",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_segments", "speech_duration", "covered_duration")
        ),
        duration,
        when(duration.isNotNull(), silence).alias("silence_duration"),
    )


def deduplicate_tracks(tracks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per clip, pruned to `columns` so that unused frame arrays are never read."""
    return tracks.select("clip_id", *columns).dropDuplicates(["clip_id"])


def explode_pitch_frames(
    tracks: DataFrame, threshold: float = contours.VOICED_PERIODICITY_THRESHOLD
) -> DataFrame:
    """Return one timestamped row per pitch frame, interpolating pitch across unvoiced intervals."""
    periodicity = col("periodicity")
    contour = contours.interpolate_unvoiced(col("pitch"), periodicity, threshold)
    frames = deduplicate_tracks(tracks, ["pitch", "periodicity"]).select(
        "clip_id", periodicity, posexplode(contour).alias("frame_no", "hz")
    )
    return frames.select(
        "clip_id",
        "frame_no",
        ((col("frame_no") + 0.5) * contours.PITCH_HOP_SECONDS).alias("time_s"),
        contours.is_voiced(get(periodicity, "frame_no"), threshold).alias("voiced"),
        col("hz").alias("pitch"),
    )


def compute_clip_measures(
    tracks: DataFrame, segments: DataFrame | None, with_quality: bool = True
) -> DataFrame:
    """Compute pitch, noise, reverberation, speech duration and quality scores, where the model output provides them.

    Noise and reverberation are averaged over `segments`, or over the whole clip if `segments` is None.
    """
    contour = col("contour")
    mean = col("utterance_pitch_mean")
    pitch_columns = (
        ["utterance_pitch_mean", "utterance_pitch_std"]
        if "pitch" in tracks.columns
        else []
    )
    noise_columns = ["snr", "c50"] if "snr" in tracks.columns else []
    speech_columns = [] if segments is None else ["speech_duration"]
    score_renames = {
        name: new_name
        for name, new_name in _QUALITY_SCORE_COLUMNS.items()
        if with_quality and name in tracks.columns
    }
    if pitch_columns:
        # Reduce the pitch arrays to a mean and standard deviation before any shuffle.
        tracks = (
            tracks.withColumn(
                "contour",
                contours.interpolate_unvoiced(col("pitch"), col("periodicity")),
            )
            .withColumn("utterance_pitch_mean", contours.array_mean(contour))
            .withColumn(
                "utterance_pitch_std", contours.array_sample_stddev(contour, mean)
            )
        )
    frame_renames = {name: f"{name}_frames" for name in noise_columns}
    scored_df = deduplicate_tracks(
        tracks, [*pitch_columns, *noise_columns, *score_renames]
    ).withColumnsRenamed(frame_renames)
    if speech_columns and noise_columns:
        scored_df = _filter_speech_frames(
            scored_df, segments, list(frame_renames.values())
        )
    noise_means = [
        contours.array_mean(
            contours.filter_scored_frames(
                col(frame_renames[name]), col(frame_renames[other_name])
            )
        ).alias(name)
        for name, other_name in permutations(noise_columns, 2)
    ]
    quality_scores = [
        col(name).alias(new_name) for name, new_name in score_renames.items()
    ]
    measures_df = scored_df.select(
        "clip_id", *pitch_columns, *noise_means, *quality_scores
    )
    if speech_columns:
        measures_df = measures_df.join(
            sum_segment_durations(segments), "clip_id", "full"
        )
    return measures_df.select(
        "clip_id",
        *pitch_columns,
        *noise_columns,
        *speech_columns,
        *score_renames.values(),
    )


def _filter_speech_frames(
    scored_df: DataFrame, segments: DataFrame, track_columns: Sequence[str]
) -> DataFrame:
    """Keep only the frames in `track_columns` that fall within a speech segment.

    Segments that start in the same frame are merged first, and those past the end of the clip's track are dropped.
    This bounds the collected arrays by track length, regardless of segment count.
    """
    start, end = (
        contours.noise_frame_index(col(name)) for name in ("seg_start", "seg_end")
    )
    intervals = segments.groupBy("clip_id", start.alias("start")).agg(
        F.max(end).alias("end")
    )
    n_frames = greatest(*map(array_size, track_columns))
    starts, ends = (
        sort_array(
            collect_list(
                when(col("start") < n_frames, least(name, n_frames).cast("int"))
            )
        ).alias(name)
        for name in ("start", "end")
    )
    passthrough_exprs = [
        first(name).alias(name) for name in scored_df.columns if name != "clip_id"
    ]
    aggregated_df = (
        scored_df.join(intervals, "clip_id", "left")
        .groupBy("clip_id")
        .agg(*passthrough_exprs, starts, ends)
    )
    merged_df = aggregated_df.withColumn(
        "stretches", stretches.merge(col("start"), col("end"))
    )
    return merged_df.withColumns(
        {
            name: stretches.slice_by_intervals(col(name), col("stretches"))
            for name in track_columns
        }
    )


def mix_stems(stems: DataFrame) -> DataFrame:
    """Downmix to mono `vocals` and `others`, with padding removed, for every clip that has all its stems."""
    track_columns = {
        (stem, channel): f"s{stem}_{channel}"
        for stem in range(N_STEMS)
        for channel in range(N_CHANNELS)
    }
    unpadded = F.slice("samples", 1, col("n_samples"))
    pivoted_df = stems.groupBy("clip_id", "sample_rate", "n_samples").agg(
        *(
            first(
                when(expr(f"stem = {stem} AND channel = {channel}"), unpadded), True
            ).alias(name)
            for (stem, channel), name in track_columns.items()
        )
    )

    def downmix(names: Sequence[str]) -> Column:
        def mix_sample(_: Column, i: Column) -> Column:
            return sum(col(name)[i].cast("double") for name in names) / N_CHANNELS

        return transform(names[0], mix_sample)

    return pivoted_df.filter(
        reduce(and_, (col(name).isNotNull() for name in track_columns.values()))
    ).select(
        "clip_id",
        "sample_rate",
        "n_samples",
        downmix(
            [
                name
                for (stem, _), name in track_columns.items()
                if stem == VOCALS_STEM_INDEX
            ]
        ).alias("vocals"),
        downmix(
            [
                name
                for (stem, _), name in track_columns.items()
                if stem != VOCALS_STEM_INDEX
            ]
        ).alias("others"),
    )


def find_incomplete_stems(stems: DataFrame) -> DataFrame:
    """Return the clips that `mix_stems` drops, with the number of distinct tracks each one has."""
    n_tracks = bit_count(bit_or(expr(f"shiftleft(1, stem * {N_CHANNELS} + channel)")))
    return (
        stems.groupBy("clip_id")
        .agg(n_tracks.alias("n_tracks"))
        .filter(col("n_tracks") < N_STEMS * N_CHANNELS)
    )
