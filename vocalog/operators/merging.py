"""Merge and upsert helpers for tables that describe the same records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from vocalog.operators.columns import require_columns, move_column_first, union
from vocalog.operators.joins import lookup_join
from vocalog.session import materialize

POSITION_KEY = ["shard", "row_no"]
SAMPLE_KEY = ["corpus", "sample_id"]


def merge_metadata(
    dataset_df: DataFrame,
    metadata_df: DataFrame,
    join_key: str,
    id_col: str,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Inner join the dataset to its metadata on `join_key`, keeping rows where `id_col` also matches.

    The metadata ID is kept as `metadata_<id_col>`. Other metadata columns must not conflict with dataset
    columns; list any that do in `drop_cols`. Metadata too large to broadcast requires one shuffle of the
    audio; `plans.audio_store` avoids this when a corpus is merged more than once.
    """
    require_columns(metadata_df, [join_key, id_col, *drop_cols], "Merging metadata")
    require_columns(dataset_df, [join_key, id_col], "Merging metadata")
    metadata_id_col = f"metadata_{id_col}"
    lookup_df = (
        metadata_df.drop(*drop_cols)
        .withColumnRenamed(id_col, metadata_id_col)
        .dropDuplicates([join_key])
    )
    conflicting_cols = sorted(
        set(lookup_df.columns) & set(dataset_df.columns) - {join_key}
    )
    if conflicting_cols:
        raise ValueError(
            f"Both sides have the columns {conflicting_cols}; drop them from the metadata"
        )
    joined_df = lookup_join(dataset_df, lookup_df, [join_key], "inner", spread_by=None)
    return joined_df.filter(col(id_col).eqNullSafe(col(metadata_id_col)))


def find_merge_violations(
    dataset_df: DataFrame, metadata_df: DataFrame, join_key: str, id_col: str
) -> DataFrame:
    """Return the keys that `merge_metadata` excludes, with the reason in `problem`. Reads no large columns."""
    metadata_id_col = f"metadata_{id_col}"
    left_df = dataset_df.select(
        join_key, "split", id_col, lit(True).alias("in_dataset")
    )
    right_df = metadata_df.select(
        join_key, col(id_col).alias(metadata_id_col)
    ).dropDuplicates([join_key])
    problem = (
        when(isnull("in_metadata"), "no_metadata")
        .when(isnull("in_dataset"), "no_clip")
        .when(~col(id_col).eqNullSafe(col(metadata_id_col)), "id_differs")
    )
    return (
        left_df.join(right_df.withColumn("in_metadata", lit(True)), join_key, "full")
        .select(join_key, problem.alias("problem"), "split", id_col, metadata_id_col)
        .filter(isnotnull("problem"))
    )


def compare_shards(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct shards in `left_df`, flagged as `shared` if they also appear in `right_df`."""
    right_shards_df = (
        right_df.select("shard").distinct().withColumn("shared", lit(True))
    )
    return materialize(
        left_df.select("shard")
        .distinct()
        .join(right_shards_df, "shard", "left")
        .fillna({"shared": False})
    )


def join_by_position(
    left_df: DataFrame, right_df: DataFrame, column: str, dedup_col: str | None = None
) -> DataFrame:
    """Prepend `column` from `left_df` to `right_df`, joining on shard and row position.

    Unmatched rows are kept, with nulls for the other side. If `right_df` contains duplicate rows,
    pass their ID column as `dedup_col` to deduplicate them.
    """
    lookup_df = left_df.select(*POSITION_KEY, column)
    unmatched_df = lookup_df.join(
        right_df.select(*POSITION_KEY).distinct(), POSITION_KEY, "left_anti"
    )
    joined_df = lookup_join(
        right_df.drop(column), lookup_df, POSITION_KEY, spread_by=None
    )
    # Duplicates share a position, so they are already co-located if the join required a shuffle.
    deduped_df = (
        joined_df.dropDuplicates([*POSITION_KEY, dedup_col]) if dedup_col else joined_df
    )
    return move_column_first(union([deduped_df, unmatched_df]), column)


def _version_key() -> Column:
    return struct("annotated_at", "utt_id")


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the most recently annotated row per sample. Each task drops its older versions before the shuffle."""
    window = Window.partitionBy(*SAMPLE_KEY).orderBy(
        desc("annotated_at"), desc("utt_id")
    )
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def get_rows_to_upsert(
    incoming_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return incoming rows that are new or supersede an existing version. Reads only the keys of `existing_df`."""
    latest_df = get_latest_versions(incoming_df.filter(isnotnull("sample_id")))
    if existing_df is None:
        return latest_df
    current_versions_df = existing_df.groupBy(*SAMPLE_KEY).agg(
        F.max(_version_key()).alias("_current")
    )
    should_upsert = isnull("_current") | (_version_key() > col("_current"))
    return (
        latest_df.join(current_versions_df, SAMPLE_KEY, "left")
        .filter(should_upsert)
        .select(*incoming_df.columns)
    )
