"""Queries that compute speech measures from audio, frame-level model output and transcripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from vocalog.operators import acoustics, audio, frames, phonemes, side_files
from vocalog.operators.batching import Model
from vocalog.plans import annotate, inference, recipes, update
from vocalog.session import new_temp_folder
from vocalog.sources.tables import read_settings, read_table, read_tables

MEASURE_COLUMNS = (
    "utterance_pitch_mean",
    "utterance_pitch_std",
    "snr",
    "c50",
    "speech_duration",
    "phonemes",
    "speaking_rate",
    "stoi",
    "si_sdr",
    "pesq",
)


def _load_payloads(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return audio.prepare_model_inputs(
        *read_tables(spark, tables, "clips", "audio_files"), columns
    )


def annotate_clips(spark: SparkSession, tables: str) -> DataFrame:
    """Annotate each clip with all measures, computed from stored model output."""
    inputs = read_tables(
        spark, tables, "clips", "clip_tracks", "voice_segments", "lexicon"
    )
    annotated = annotate.annotate_corpus(
        *inputs, new_temp_folder(spark, "annotated"), text_column="transcription"
    )
    return annotated.select("clip_id", "shard", "text", *MEASURE_COLUMNS)


def interpolate_unvoiced_pitch(spark: SparkSession, tables: str) -> DataFrame:
    """Return timestamped pitch contours, interpolated across unvoiced frames."""
    return frames.explode_pitch_frames(read_table(spark, tables, "clip_tracks"))


def speech_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compare detected speech with audio duration to show silence and time double-counted by overlapping segments."""
    durations = audio.inspect_audio(*read_tables(spark, tables, "clips", "audio_files"))
    return frames.compute_speech_coverage(
        durations, read_table(spark, tables, "voice_segments")
    )


def phonemize_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """Phonemize each transcript and compute phonemes per second of detected speech."""
    phonemized = phonemes.with_phonemes(
        *read_tables(spark, tables, "utterances", "lexicon"), "utt_id"
    )
    rate = phonemes.phoneme_rate_over_speech("phonemes", "speech_duration")
    return phonemized.select(
        "utt_id", "phonemes", "n_words", "n_unknown", rate.alias("phoneme_rate")
    )


def speaking_rate_from_audio(spark: SparkSession, tables: str) -> DataFrame:
    """Compute phonemes per second over the full audio duration, for corpora without voice activity detection."""
    clips = audio.inspect_audio(*read_tables(spark, tables, "clips", "audio_files"))
    phonemized = phonemes.with_phonemes(
        clips, read_table(spark, tables, "lexicon"), "clip_id", "transcription"
    )
    rate = phonemes.phoneme_rate_over_audio("phonemes", "duration")
    return phonemized.select(
        "clip_id",
        length("phonemes").alias("n_units"),
        "duration",
        rate.alias("speaking_rate"),
    )


def relabel_word_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute words per second of exported audio and assign the rates to seven quantile bins per shard."""
    utterances, wav_listing = read_tables(spark, tables, "utterances", "wav_listing")
    folder = new_temp_folder(spark, "relabelled")
    update.store_by_shard(utterances, folder)
    return annotate.relabel_word_rate(spark, folder, wav_listing, keep=("utt_id",))


def unknown_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find out-of-vocabulary words, which distort phoneme counts."""
    return phonemes.find_oov_words(*read_tables(spark, tables, "utterances", "lexicon"))


def map_audio_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Compute signal levels per clip, excluding near-silent clips."""
    return acoustics.filter_audible_clips(_load_payloads(spark, tables, "speaker_id"))


def batch_clips_by_length(spark: SparkSession, tables: str) -> DataFrame:
    """Batch and pad clips of similar length, returning each clip's RMS level, batch and padding."""
    clips, audio_files = read_tables(spark, tables, "clips", "audio_files")
    level_model = Model("level meter", acoustics.level_meter)
    return inference.run_model(
        clips, audio_files, level_model, "rms double", new_temp_folder(spark, "levels")
    )


def manifests_to_tagged_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Tag each recording in the CSV manifests with its phoneme rate over the full audio and the matching keyword."""
    lines, audio_files, lexicon = read_tables(
        spark, tables, "text_lines", "audio_files", "lexicon"
    )
    records = side_files.parse_manifests(
        side_files.filter_by_folder(lines, "manifests/")
    )
    scheme = read_settings(spark, tables).scheme("v2")
    tagged = recipes.tag_manifests(
        records,
        recipes.AnnotationInputs(lexicon, audio_files),
        scheme,
        new_temp_folder(spark, "manifests"),
    )
    annotation_columns = (
        col("audio_status").alias("status"),
        "duration",
        "phonemes",
        "phoneme_rate",
        "speaking_rate",
    )
    return tagged.select(
        "manifest", "line_no", "audio_path", "text", *annotation_columns
    )
