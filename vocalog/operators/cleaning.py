"""Filters for unusable rows, and reports on what they drop."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from vocalog.functions import paths
from vocalog.functions.numbers import hours, present
from vocalog.functions.text import normalize_integer_string
from vocalog.operators.columns import require_columns
from vocalog.operators.joins import lookup_join

# These estimates are required to generate a row's description.
NON_NULL_COLUMNS = ("snr", "c50")
# Speaker ids known to be shared by more than one voice.
EXCLUDED_SPEAKERS = (1734, 2074, 2262, 3546, 3793, 4455, 6032, 8097, 8295)


def _is_nan(df: DataFrame, column: str) -> Column:
    is_float = isinstance(df.schema[column].dataType, (FloatType, DoubleType))
    return isnan(column) if is_float else lit(False)


def is_complete(df: DataFrame, columns: Sequence[str] = NON_NULL_COLUMNS) -> Column:
    """Return a predicate that is true when none of `columns` is null or NaN."""
    require_columns(df, columns, "Cleaning")
    return reduce(
        and_,
        (isnotnull(column) & ~_is_nan(df, column) for column in columns),
        lit(True),
    )


def count_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    required_columns: Sequence[str] = NON_NULL_COLUMNS,
) -> DataFrame:
    """Count nulls and NaNs per shard and column, before and after dropping rows that lack a required value."""
    is_kept = col("_kept")
    agg_exprs = [
        struct(
            count_if(isnull(column)).alias("n_null"),
            count_if(_is_nan(df, column)).alias("n_nan"),
            count_if(is_kept).alias("n_rows_after"),
            count_if(is_kept & ~is_complete(df, [column])).alias("n_missing_after"),
        ).alias(column)
        for column in columns
    ]
    return (
        df.withColumn("_kept", is_complete(df, required_columns))
        .groupBy("shard")
        .agg(count("*").alias("n_rows"), *agg_exprs)
        .unpivot(["shard", "n_rows"], list(columns), "column_name", "figures")
        .select("shard", "column_name", "n_rows", "figures.*")
    )


def filter_by_minimums(df: DataFrame, minimums: Mapping[str, float]) -> DataFrame:
    """Keep rows that meet every minimum. NaN is rejected explicitly, because Spark sorts it above all numbers."""
    conditions = (col(column) >= minimum for column, minimum in minimums.items())
    return df.filter(reduce(and_, conditions, is_complete(df, list(minimums))))


def with_exclusion_reason(
    df: DataFrame,
    bad_ids: DataFrame,
    excluded_speakers: Collection[int] = EXCLUDED_SPEAKERS,
) -> DataFrame:
    """Add `exclusion`: 'excluded_speaker', else 'bad_sample' if the sample is in `bad_ids`, else null."""
    flagged_ids = bad_ids.withColumn("_listed", lit(True))
    is_excluded = normalize_integer_string(col("speaker_id")).isin(
        [str(speaker) for speaker in excluded_speakers]
    )
    reason = when(is_excluded, "excluded_speaker").when(col("_listed"), "bad_sample")
    return (
        lookup_join(df, flagged_ids, ["sample_id"], spread_by="utt_id")
        .withColumn("exclusion", reason)
        .drop("_listed")
    )


def count_exclusions(flagged_df: DataFrame) -> DataFrame:
    """Count rows per split before filtering, after the speaker filter and after the sample filter."""
    return flagged_df.groupBy("split").agg(
        count("*").alias("n_rows"),
        count_if(~col("exclusion").eqNullSafe("excluded_speaker")).alias(
            "n_after_speakers"
        ),
        count_if(isnull("exclusion")).alias("n_after_samples"),
    )


def _expected_audio_path() -> Column:
    return concat(lit(paths.AUDIO_FOLDER), paths.base_name("file_name"))


def summarise_dropped_rows(
    flagged_df: DataFrame,
    listing: DataFrame,
    required_columns: Sequence[str] = NON_NULL_COLUMNS,
) -> DataFrame:
    """Return row counts and hours per corpus, split and outcome (the first applicable drop reason, or 'kept').

    Rows are aggregated before the join with the file listing, and only rows not already dropped keep their
    path. The join therefore processes one row per file, and no individual rows without a file name.
    """
    reason = coalesce(
        "exclusion", when(~is_complete(flagged_df, required_columns), "incomplete")
    )
    file_totals = flagged_df.groupBy(
        "corpus",
        "split",
        reason.alias("reason"),
        when(reason.isNull(), _expected_audio_path()).alias("path"),
    ).agg(
        count("*").alias("n_rows"), F.sum(present("speech_duration")).alias("seconds")
    )
    existing_paths = listing.select("path").distinct().withColumn("listed", lit(True))
    missing_audio_reason = when(isnotnull("path") & isnull("listed"), "audio_lost")
    return (
        file_totals.join(existing_paths, "path", "left")
        .groupBy(
            "corpus",
            "split",
            coalesce("reason", missing_audio_reason, lit("kept")).alias("outcome"),
        )
        .agg(F.sum("n_rows").alias("n_rows"), hours("seconds").alias("hours"))
    )


def find_orphan_files(
    df: DataFrame,
    listing: DataFrame,
    required_columns: Sequence[str] = NON_NULL_COLUMNS,
) -> DataFrame:
    """Return the WAV files directly under the audio folder that no complete row references, with the `reason`."""
    references = df.filter(isnotnull("file_name")).groupBy(
        _expected_audio_path().alias("path")
    )
    references = references.agg(
        bool_or(is_complete(df, required_columns)).alias("in_use")
    )
    path = col("path")
    is_direct_child = path == concat(lit(paths.AUDIO_FOLDER), paths.base_name(path))
    files = listing.filter(is_direct_child & path.endswith(".wav")).select(
        "path", "size_bytes"
    )
    reason = when(isnull("in_use"), "never_named").otherwise("row_dropped")
    return (
        files.dropDuplicates(["path"])
        .join(references, "path", "left")
        .filter(~col("in_use").eqNullSafe(True))
        .select("path", "size_bytes", reason.alias("reason"))
    )
