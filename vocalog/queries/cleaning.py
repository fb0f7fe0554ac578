"""Queries that remove unusable rows and files and report what was dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, when

from vocalog.operators import cleaning
from vocalog.operators.side_files import parse_bad_sample_ids, filter_by_folder
from vocalog.plans import clean
from vocalog.session import new_temp_folder
from vocalog.sources.tables import read_table, read_tables


def drop_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return rows that have both a noise and a reverberation estimate."""
    cleaned = clean.drop_incomplete(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "cleaned")
    )
    return cleaned.select("utt_id", "shard", "row_no", "file_name", "snr", "c50")


def incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows that cleaning would drop, listing their missing estimates."""
    utterances = read_table(spark, tables, "utterances")
    missing_columns = (
        when(~cleaning.is_complete(utterances, [column]), column)
        for column in cleaning.NON_NULL_COLUMNS
    )
    incomplete = utterances.filter(~cleaning.is_complete(utterances))
    return incomplete.select(
        "utt_id",
        "shard",
        "row_no",
        "file_name",
        concat_ws(",", *missing_columns).alias("lacking"),
    )


def missing_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls and NaNs per shard and measure, before and after cleaning."""
    utterances = read_table(spark, tables, "utterances")
    return cleaning.count_missing_values(
        utterances,
        [name for name, data_type in utterances.dtypes if data_type == "double"],
    )


def orphan_audio_files(spark: SparkSession, tables: str) -> DataFrame:
    """List exported WAV files that no row references after cleaning."""
    utterances, wav_listing = read_tables(spark, tables, "utterances", "wav_listing")
    return clean.list_orphans(
        utterances, wav_listing, new_temp_folder(spark, "orphans")
    )


def remove_bad_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out excluded speakers and blocklisted samples."""
    blocklist_lines = filter_by_folder(
        read_table(spark, tables, "text_lines"), "lists/"
    )
    cleaned = clean.remove_bad_samples(
        read_table(spark, tables, "utterances"),
        blocklist_lines,
        new_temp_folder(spark, "cleaned"),
    )
    return cleaned.select("utt_id", "corpus", "split", "sample_id", "speaker_id")


def filter_clean_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """Return recordings with low noise and reverberation."""
    utterances = read_table(spark, tables, "utterances")
    clean_recordings = clean.keep_clean(
        utterances, new_temp_folder(spark, "cleaned"), {"snr": 50.0, "c50": 55.0}
    )
    return clean_recordings.select(
        "utt_id", "corpus", "split", "speaker_id", "snr", "c50"
    )


def cleaning_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Report the rows and hours dropped from each split, by exclusion reason."""
    bad_ids = parse_bad_sample_ids(
        filter_by_folder(read_table(spark, tables, "text_lines"), "lists/")
    )
    flagged = cleaning.with_exclusion_reason(
        read_table(spark, tables, "utterances"), bad_ids
    )
    return cleaning.summarise_dropped_rows(
        flagged, read_table(spark, tables, "wav_listing")
    )


def required_columns_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each shard has the columns required by each prompt mode."""
    return clean.check_prompt_inputs(read_table(spark, tables, "utterances"))
