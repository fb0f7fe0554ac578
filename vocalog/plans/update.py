"""In-place updates to a stored corpus. Only shards with actual changes are rewritten; see `sources.shards`.

Every job returns one row per shard in the folder: `shard`, `version`, `n_rows`, `n_removed` and the stored `columns`.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import DataType, StringType

from vocalog.functions.text import normalize_integer_string
from vocalog.operators.cleaning import EXCLUDED_SPEAKERS
from vocalog.operators.columns import quoted
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.layout import sort_for_write
from vocalog.sources.audio_table import BUCKETS_FILE
from vocalog.sources.datasets import read_dataset
from vocalog.sources.outputs import FolderSnapshot, Run, new_run
from vocalog.sources.shards import MANIFEST, POSITION_COLUMN, ShardFolder

# Struct column holding the new values, with one field per column to update.
VALUES_COLUMN = "_values"


def store_by_shard(df: DataFrame, folder: str) -> None:
    with new_run(df.sparkSession, folder) as run:
        _write_by_shard(run, df)


def _write_by_shard(run: Run, df: DataFrame) -> None:
    run.write(sort_for_write(df, "shard", "row_no"), by=["shard"])


def open_shards(spark: SparkSession, folder: str) -> ShardFolder:
    """Open a folder's shards. Job output with a different layout is first rewritten once, partitioned by shard."""
    snapshot = FolderSnapshot.of(spark, folder)
    if (last_run := snapshot.run) and not (
        last_run.has(MANIFEST)
        or last_run.has(BUCKETS_FILE)
        or last_run.folders() == ["shard"]
    ):
        with snapshot.next_run() as run:
            _write_by_shard(run, read_dataset(spark, folder))
    return ShardFolder.open(spark, folder)


def remove_rows(spark: SparkSession, folder: str, condition: Column) -> DataFrame:
    """Delete rows matching the condition. Columns missing from a shard evaluate to null."""
    shards = open_shards(spark, folder)
    deletes = measured(shards.read().filter(condition).select(POSITION_COLUMN))
    affected_shards = deletes.rows.select(f"{POSITION_COLUMN}.shard")
    return _commit_shard_updates(
        shards,
        affected_shards,
        lambda df: lookup_join(
            df, deletes, [POSITION_COLUMN], "left_anti", spread_by=None
        ),
    )


def withdraw_speakers(
    spark: SparkSession, folder: str, speaker_ids: Collection[int] = EXCLUDED_SPEAKERS
) -> DataFrame:
    """Delete all rows for the given speakers, comparing speaker IDs as integers."""
    return remove_rows(
        spark,
        folder,
        normalize_integer_string(col("speaker_id")).isin(
            [str(speaker_id) for speaker_id in speaker_ids]
        ),
    )


def set_values(
    spark: SparkSession, folder: str, values: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update or add columns for rows matching the condition."""
    shards = open_shards(spark, folder)
    new_values = struct(*(value.alias(name) for name, value in values.items()))
    return update_shard_values(
        shards, shards.read().filter(condition).withColumn(VALUES_COLUMN, new_values)
    )


def update_shard_values(
    shards: ShardFolder,
    assignments: DataFrame,
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply `VALUES_COLUMN` to the rows identified by `POSITION_COLUMN`, skipping shards with no changes.

    `assignments` also contains the current values of the target columns, so change detection needs no join.
    Each column keeps its stored data type unless the new values are strings.
    """
    new_types = {
        field.name: field.dataType
        for field in assignments.schema[VALUES_COLUMN].dataType
    }

    def get_old_and_new_values(
        df: DataFrame, name: str, data_type: DataType
    ) -> tuple[Column, Column]:
        if name not in df.columns:
            return lit(None).cast(data_type), col(VALUES_COLUMN)[name]
        data_type = data_type if data_type == StringType() else df.schema[name].dataType
        return col(quoted(name)).cast(data_type), col(VALUES_COLUMN)[name].cast(
            data_type
        )

    old_values, new_values = (
        struct(*fields)
        for fields in zip(
            *(
                get_old_and_new_values(assignments, *column)
                for column in new_types.items()
            )
        )
    )
    join_keys = {
        "_place_shard": col(POSITION_COLUMN)["shard"],
        "_place_position": col(POSITION_COLUMN)["position"],
    }
    updates = measured(
        assignments.filter(~old_values.eqNullSafe(new_values))
        .withColumns(join_keys)
        .select(*join_keys, VALUES_COLUMN)
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        value_pairs = {
            name: get_old_and_new_values(df, name, data_type)
            for name, data_type in new_types.items()
        }
        updated_columns = {
            name: when(isnull(VALUES_COLUMN), old).otherwise(new)
            for name, (old, new) in value_pairs.items()
        }
        joined = lookup_join(
            df.withColumns(join_keys), updates, list(join_keys), spread_by=None
        )
        return joined.withColumns(updated_columns).drop(*join_keys, VALUES_COLUMN)

    return _commit_shard_updates(
        shards, updates.rows.selectExpr("_place_shard AS shard"), apply_updates, reports
    )


def _commit_shard_updates(
    shards: ShardFolder,
    affected_shards: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    with shards.state.next_run() as run:
        updated_shards = shards.replace(run, affected_shards, transform)
        for name, report in (reports or {}).items():
            run.write_report(name, report)
    previous_counts = shards.versions().select("shard", col("n_rows").alias("n_before"))
    n_removed = (col("n_before") - col("n_rows")).alias("n_removed")
    return (
        updated_shards.versions()
        .join(previous_counts, "shard")
        .select("shard", "version", "n_rows", n_removed, "columns")
    )
