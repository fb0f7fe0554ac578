"""Queries that run the streaming jobs over the available files and read back their output."""

from pyspark.sql import DataFrame, SparkSession

from vocalog.session import new_temp_folder
from vocalog.sources import schemas
from vocalog.sources.tables import read_settings, table_path
from vocalog.streaming import jobs
from vocalog.streaming.tables import read_stream


def _read_utterance_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_stream(spark, table_path(tables, "utterances"), schemas.UTTERANCES)


def stream_tag_utterances(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and tag utterances as they arrive."""
    scheme = read_settings(spark, tables).scheme("v2").without_pitch()
    tagged_df = jobs.tag_utterances(
        _read_utterance_stream(spark, tables), scheme, new_temp_folder(spark, "stream")
    )
    return tagged_df.select("utt_id", "split", *scheme.label_columns)


def stream_hourly_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count noise labels per corpus and hour to detect drift in recording quality early."""
    scheme = read_settings(spark, tables).scheme("v2")
    return jobs.count_noise_labels(
        _read_utterance_stream(spark, tables), scheme, new_temp_folder(spark, "stream")
    )


def stream_closed_hour_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Emit per-corpus totals once for each closed hourly window, counting late rows in their arrival hour."""
    return jobs.aggregate_hourly_totals(
        _read_utterance_stream(spark, tables), new_temp_folder(spark, "stream")
    )


def stream_speaker_pitch(spark: SparkSession, tables: str) -> DataFrame:
    """Track each speaker's running mean pitch and current pitch label."""
    scheme = read_settings(spark, tables).scheme("v2")
    return jobs.track_speaker_pitch(
        _read_utterance_stream(spark, tables), scheme, new_temp_folder(spark, "stream")
    )


def stream_measure_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Track running statistics per corpus and measure, from which outlier bounds can be derived."""
    return jobs.track_measures(
        _read_utterance_stream(spark, tables), new_temp_folder(spark, "stream")
    )


def stream_pair_clips_with_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Join clips with the quality scores delivered by a separate scorer within one day."""
    clips_df = read_stream(spark, table_path(tables, "clips"), schemas.CLIPS)
    scores_df = read_stream(
        spark, table_path(tables, "clip_tracks"), schemas.CLIP_SCORES
    )
    joined_df = jobs.join_clips_with_scores(
        clips_df, scores_df, new_temp_folder(spark, "stream")
    )
    return joined_df.select(
        "clip_id", "corpus", "transcription", "stoi", "si_sdr", "pesq", "wait_seconds"
    )


def stream_ingest_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest recordings as they land in the speaker folders and return per-speaker totals."""
    audio_files_df = read_stream(
        spark, table_path(tables, "audio_files"), schemas.AUDIO_FILES
    )
    return jobs.ingest_recordings(
        audio_files_df, new_temp_folder(spark, "stream"), pcm16_only=True
    )


def stream_generation_health(spark: SparkSession, tables: str) -> DataFrame:
    """Report description generation throughput, retries and failures per backend and hour."""
    request_log_df = read_stream(
        spark, table_path(tables, "llm_replies"), schemas.REQUEST_LOG
    )
    return jobs.watch_generation(request_log_df, new_temp_folder(spark, "stream"))
