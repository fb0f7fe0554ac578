"""Queries that merge, enrich, union and upsert corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, zeroifnull

from vocalog.operators import frames, merging, side_files
from vocalog.operators.columns import (
    UnionSource,
    union_sources,
    with_numeric_speaker_id,
)
from vocalog.plans import audio_store, combine
from vocalog.session import new_temp_folder
from vocalog.sources.shards import DEFAULT_SPLIT
from vocalog.sources.tables import read_table, read_tables

# The corpus that is stored with one shard per speaker.
SPEAKER_CORPUS = "studiovoices"


def attach_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """Add clip file names to the scored rows, joining on shard and row position."""
    clips = read_table(spark, tables, "clips").withColumn(
        "file_name", col("audio.path")
    )
    scored = read_table(spark, tables, "clip_tracks")
    joined = combine.attach_file_names(
        clips, scored, new_temp_folder(spark, "attached"), once_per="clip_id"
    )
    return joined.selectExpr(
        "file_name", "shard", "row_no", "clip_id AS scored_clip_id", "sample_id", "pesq"
    )


def merge_audio_with_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Join clips to their quality scores, keeping rows whose sample IDs match."""
    clips, tracks = read_tables(spark, tables, "clips", "clip_tracks")
    columns_to_drop = ["shard", "row_no", "pitch", "periodicity", "snr", "c50"]
    merged = combine.merge_with_metadata(
        clips, tracks, new_temp_folder(spark, "merged"), drop=columns_to_drop
    )
    n_bytes = length("audio.bytes").cast("bigint").alias("n_bytes")
    id_columns = ("sample_id", "metadata_sample_id")
    return merged.select(
        "clip_id",
        "corpus",
        "split",
        *id_columns,
        "transcription",
        n_bytes,
        "stoi",
        "sdr",
        "pesq"
    )


def merge_into_audio_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store clips and their audio once, then merge in quality scores followed by speech durations."""
    clips, audio_files, tracks, segments = read_tables(
        spark, tables, "clips", "audio_files", "clip_tracks", "voice_segments"
    )
    table_path = new_temp_folder(spark, "audio-table")
    audio_store.store_audio(clips, audio_files, table_path)
    scores = tracks.selectExpr("clip_id", "sample_id", "stoi", "sdr AS si_sdr", "pesq")
    audio_store.merge_set(scores, table_path, "scores", id_column="sample_id")
    corpus = audio_store.merge_set(
        frames.sum_segment_durations(segments), table_path, "speech"
    )
    digest = sha2("audio.bytes", 256).alias("sha256")
    speech_duration = zeroifnull("speech_duration")
    merged_columns = (
        "scores",
        "stoi",
        "si_sdr",
        "pesq",
        speech_duration.alias("speech_duration"),
    )
    return corpus.select("clip_id", "corpus", "split", digest, *merged_columns)


def grow_audio_store(spark: SparkSession, tables: str) -> DataFrame:
    """Build an audio table from the training clips and their speech durations, then append the remaining clips."""
    clips, audio_files, segments = read_tables(
        spark, tables, "clips", "audio_files", "voice_segments"
    )
    table_path = new_temp_folder(spark, "audio-table")
    durations = frames.sum_segment_durations(segments)

    def merge_speech_durations(stored_clips: DataFrame) -> DataFrame:
        matched_durations = durations.join(
            stored_clips.select("clip_id").hint("merge"), "clip_id", "left_semi"
        )
        return audio_store.merge_set(
            matched_durations, table_path, "speech", extend=True
        )

    merge_speech_durations(
        audio_store.store_audio(
            clips.filter(col("split") == DEFAULT_SPLIT), audio_files, table_path
        )
    )
    corpus = merge_speech_durations(
        audio_store.add_clips(clips, audio_files, table_path)
    )
    return corpus.select(
        "clip_id",
        "split",
        sha2("audio.bytes", 256).alias("sha256"),
        "speech",
        "speech_duration",
    )


def merge_violations(spark: SparkSession, tables: str) -> DataFrame:
    """List the violations that prevent clips from being merged with their scores."""
    clips, tracks = read_tables(spark, tables, "clips", "clip_tracks")
    return merging.find_merge_violations(clips, tracks, "clip_id", "sample_id")


def _add_gender(
    spark: SparkSession,
    tables: str,
    folder: str,
    roster_format: side_files.RosterFormat,
) -> DataFrame:
    lines = side_files.filter_by_folder(read_table(spark, tables, "text_lines"), folder)
    enriched = combine.add_gender(
        read_table(spark, tables, "clips"),
        lines,
        roster_format,
        new_temp_folder(spark, "gendered"),
    )
    return enriched.select("clip_id", "split", "speaker_id", "gender")


def add_gender_from_piped_roster(spark: SparkSession, tables: str) -> DataFrame:
    """Add speaker gender to each clip from space-padded, pipe-delimited rosters."""
    return _add_gender(
        spark, tables, "rosters_piped/", side_files.PIPE_DELIMITED_ROSTER
    )


def add_gender_from_tabbed_roster(spark: SparkSession, tables: str) -> DataFrame:
    """Add speaker gender to each clip from tab-delimited rosters."""
    return _add_gender(
        spark, tables, "rosters_tabbed/", side_files.TAB_DELIMITED_ROSTER
    )


def union_corpora(spark: SparkSession, tables: str) -> DataFrame:
    """Union the raw and annotated corpora under a common schema."""
    clips = with_numeric_speaker_id(read_table(spark, tables, "clips")).withColumn(
        "file_name", col("audio.path")
    )
    utterances = with_numeric_speaker_id(read_table(spark, tables, "utterances"))
    sources = [
        UnionSource("clips", clips, {"clip_id": "row_id", "transcription": "text"}),
        UnionSource("utterances", utterances, {"utt_id": "row_id"}),
    ]
    return union_sources(sources).select(
        "file_name",
        "source",
        "row_id",
        "corpus",
        "split",
        "sample_id",
        "speaker_id",
        "gender",
        "text",
        "snr",
    )


def rename_speaker_files(spark: SparkSession, tables: str) -> DataFrame:
    """Map per-speaker shards to the file names that the description job expects."""
    utterances = read_table(spark, tables, "utterances").filter(
        col("corpus") == SPEAKER_CORPUS
    )
    return combine.rename_speaker_shards(utterances, new_temp_folder(spark, "renamed"))


def upsert_annotations(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all weekly batches and return the latest annotation for each sample."""
    latest_annotations = combine.upsert_weekly_batches(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "current")
    )
    return latest_annotations.select(
        "corpus", "sample_id", "utt_id", "annotated_at", "snr", "c50", "speaking_rate"
    )
