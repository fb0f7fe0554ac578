"""Audio ingestion, validation and export queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vocalog.operators import audio, side_files
from vocalog.operators.side_files import filter_by_folder
from vocalog.plans import export, ingest
from vocalog.session import new_temp_folder
from vocalog.sources.tables import read_table


def _read_clips_and_audio_files(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "clips"), read_table(spark, tables, "audio_files")


def build_speaker_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the readable recordings from the speaker folders and join them with their transcripts."""
    lines_df = filter_by_folder(read_table(spark, tables, "text_lines"), "transcripts/")
    recordings_df = ingest.build_speaker_tables(
        read_table(spark, tables, "audio_files"),
        lines_df,
        new_temp_folder(spark, "speakers"),
    )
    text_columns = ("transcription", "transcription_normalised")
    return recordings_df.select(
        col("audio.path").alias("audio_path"),
        "speaker_id",
        "file_name",
        *text_columns,
        "n_frames"
    )


def transcript_line_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the ingestion status of each line in the transcript files."""
    lines_df = filter_by_folder(read_table(spark, tables, "text_lines"), "transcripts/")
    return side_files.audit_transcripts(
        lines_df, filter_by_folder(read_table(spark, tables, "audio_files"), "waves/")
    )


def import_csv_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Import the CSV manifests and return each record with the size of its embedded audio."""
    lines_df = filter_by_folder(read_table(spark, tables, "text_lines"), "manifests/")
    imported_df = ingest.import_manifests(
        lines_df,
        read_table(spark, tables, "audio_files"),
        new_temp_folder(spark, "imported"),
    )
    return imported_df.select(
        "manifest",
        "line_no",
        col("audio.path").alias("audio_path"),
        "transcript",
        "n_bytes",
    )


def audio_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the decoding status, format and duration of each clip's audio."""
    metadata_df = audio.inspect_audio(
        *_read_clips_and_audio_files(spark, tables), empty_is_absent=True
    )
    return metadata_df.select(
        "clip_id", "source", "status", "sample_rate", "channels", "n_frames", "duration"
    )


def export_audio_files(spark: SparkSession, tables: str) -> DataFrame:
    """Export the audio as WAV files and return each clip with its output file."""
    exported_df = export.export_audio(
        *_read_clips_and_audio_files(spark, tables), new_temp_folder(spark, "exported")
    )
    return exported_df.select(
        "file_name", "clip_id", "shard", "row_no", "source", "n_bytes", "sha256"
    )


def export_audio_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Export the first ten clips of each shard as an audio preview."""
    return export.export_preview(
        *_read_clips_and_audio_files(spark, tables), new_temp_folder(spark, "preview")
    )


def resample_and_cut_audio(spark: SparkSession, tables: str) -> DataFrame:
    """Return each clip's length and level after preprocessing for the quality model (mono, 16 kHz, at most 15 s)."""
    return export.prepare_waveforms(
        *_read_clips_and_audio_files(spark, tables), new_temp_folder(spark, "waveforms")
    ).drop("waveform")


def split_vocals_from_stems(spark: SparkSession, tables: str) -> DataFrame:
    """Downmix source-separation stems into a vocal track and a non-vocal track."""
    return export.split_vocals(
        read_table(spark, tables, "stem_tracks"), new_temp_folder(spark, "vocals")
    )
