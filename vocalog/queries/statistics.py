"""Summary statistics for corpora, speakers and labels."""

from pyspark.sql import DataFrame, SparkSession

from vocalog.measures import (
    BASIC_MEASURES,
    DISTORTION,
    SPEECH_MONOTONY,
    REVERBERATION,
    SPEAKING_RATE,
)
from vocalog.operators import speakers, statistics, tagging
from vocalog.sources.tables import read_settings, read_table


def corpus_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return row, shard, sample, speaker and word counts and total hours per corpus and split."""
    return statistics.corpus_summary(read_table(spark, tables, "utterances"))


def approx_distinct_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of the ID and text columns in each corpus."""
    columns = ["sample_id", "speaker_id", "accent", "text", "file_name"]
    return statistics.profile_cardinality(
        read_table(spark, tables, "utterances"), columns, ["corpus"]
    )


def category_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per split, gender and accent value, since unexpected spellings silently change bins and prompts."""
    return statistics.value_counts(
        read_table(spark, tables, "utterances"), ["split", "gender", "accent"]
    )


def label_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the labels of each row-level measure by frequency."""
    scheme = read_settings(spark, tables).scheme("v2").without_pitch()
    return statistics.count_labels(
        tagging.tag(read_table(spark, tables, "utterances"), scheme),
        scheme.label_columns,
    )


def label_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Count label transitions between the v1 and v2 binning schemes."""
    settings = read_settings(spark, tables)
    old_scheme, new_scheme = (
        settings.scheme(version).only(*BASIC_MEASURES) for version in ("v1", "v2")
    )
    return statistics.compute_label_transitions(
        read_table(spark, tables, "utterances"), old_scheme, new_scheme
    )


def saved_edge_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report how well the saved bin edges cover the values in each corpus."""
    scheme = read_settings(spark, tables).scheme("v2")
    return statistics.compute_edge_coverage(
        read_table(spark, tables, "utterances"), scheme, ["corpus"]
    )


def speaker_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each speaker's total hours and most frequent labels, to help choose which speakers to name."""
    settings = read_settings(spark, tables)
    scheme = settings.scheme("v2").only(
        SPEAKING_RATE, REVERBERATION, SPEECH_MONOTONY, DISTORTION
    )
    profiles_df = speakers.build_speaker_profiles(
        read_table(spark, tables, "utterances"), scheme
    )
    named_profiles_df = speakers.with_speaker_name(
        profiles_df, settings.speaker_names, "name"
    )
    return named_profiles_df.select(
        "speaker_id", "name", "n_rows", "hours", "n_genders", *scheme.label_columns
    )
