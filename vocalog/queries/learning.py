"""Models that impute missing values in the corpora. No record is scored by a model that was trained on it."""

from pyspark.sql import DataFrame, SparkSession

from vocalog.plans import learn
from vocalog.session import new_temp_folder
from vocalog.sources.tables import read_table, read_tables


def infer_speaker_gender(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each speaker's gender category from voice features, as required for pitch labels."""
    return learn.train_gender_classifier(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "gender-model")
    )


def classify_speaker_accent(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the most likely accent for each speaker."""
    return learn.train_accent_classifier(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "accent-model")
    )


def cluster_speaker_voices(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster speakers into eight voice types to show how diverse the corpora are."""
    return learn.cluster_voice_types(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "voice-types")
    )


def predict_missing_pesq(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate perceptual speech quality (PESQ) from noise and reverberation."""
    return learn.train_pesq_regressor(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "quality-model")
    )


def learn_pronunciations(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the pronunciation of each transcript word from its spelling alone (grapheme-to-phoneme)."""
    utterances_df, lexicon_df = read_tables(spark, tables, "utterances", "lexicon")
    return learn.train_pronunciation_model(
        utterances_df, lexicon_df, new_temp_folder(spark, "pronunciations")
    )


def learn_voice_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each 20 ms audio frame as speech or non-speech with a lightweight voice activity detector."""
    input_dfs = read_tables(spark, tables, "clips", "audio_files", "voice_segments")
    return learn.train_speech_detector(
        *input_dfs, new_temp_folder(spark, "speech-detector")
    )
