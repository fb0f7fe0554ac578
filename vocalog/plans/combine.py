"""Jobs that enrich a corpus from other tables, rename its shards, or upsert annotations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from vocalog.operators import merging, side_files
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.layout import rebalance_for_write, rebalance_if_scattered
from vocalog.operators.shard_names import plan_renames
from vocalog.plans.strict import raise_on_violations
from vocalog.session import materialize
from vocalog.sources.outputs import new_run, read_runs, list_runs_since_marker

DELIVERIES_PER_SNAPSHOT = 8

_SNAPSHOT_FILE = "snapshot.json"
_WEEK_SECONDS = 7 * 24 * 3600
# 1970-01-05 was the first Monday of the Unix epoch.
_FIRST_MONDAY_EPOCH_SECONDS = 4 * 24 * 3600


def attach_file_names(
    source_df: DataFrame,
    target_df: DataFrame,
    output: str,
    column: str = "file_name",
    once_per: str | None = None,
) -> DataFrame:
    """Copy a column from `source_df` into the shards of `target_df` by row position. Reports `absent_shards`.

    `output` may be the target table's folder: its unmatched shards are preserved, with
    nulls in the new column. Returns the rows of the matched shards.
    """
    shards = merging.compare_shards(source_df, target_df)
    shared_shards = measured(shards.filter("shared").select("shard"))

    def filter_to_shared_shards(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, shared_shards, ["shard"], "left_semi", spread_by="row_no"
        )

    joined_df = merging.join_by_position(
        filter_to_shared_shards(source_df), target_df, column, once_per
    )
    with new_run(source_df.sparkSession, output) as run:
        run.write(rebalance_for_write(joined_df, ["shard"]), by=["shard"])
        run.write_report("absent_shards", shards.filter("NOT shared").select("shard"))
    return filter_to_shared_shards(run.read())


def merge_with_metadata(
    dataset: DataFrame,
    metadata: DataFrame,
    output: str,
    *,
    key: str = "clip_id",
    id_column: str = "sample_id",
    drop: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Join the dataset with its metadata and write it partitioned by split. Reports `violations`.

    `strict` raises before anything is written if there are violations or an entire split has no metadata.
    """
    violations = merging.find_merge_violations(dataset, metadata, key, id_column)
    if strict:
        matched_splits = dataset.join(metadata, key, "left_semi").select("split")
        raise_on_violations(
            dataset.select("split").distinct().subtract(matched_splits.distinct()),
            "Splits have no metadata",
        )
        raise_on_violations(violations, "Dataset and metadata disagree")
    merged_df = merging.merge_metadata(dataset, metadata, key, id_column, drop)
    with new_run(dataset.sparkSession, output) as run:
        run.write(merged_df, by=["split"])
        run.write_report("violations", violations)
    return run.read()


def add_gender(
    df: DataFrame,
    roster_lines: DataFrame,
    roster_format: side_files.RosterFormat,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add each speaker's `gender` from rosters and write the corpus partitioned by split. Reports `skipped_lines`.

    `strict` raises on unlisted speakers, and on skipped lines unless the roster format expects them.
    """
    roster = side_files.parse_roster(roster_lines, roster_format)
    skipped_lines = roster.filter(isnull("speaker")).select("path", "line_no", "line")
    enriched_df = side_files.with_gender(df, roster)
    if strict:
        if not roster_format.bad_lines_expected:
            raise_on_violations(skipped_lines, "The roster has bad lines")
        raise_on_violations(
            enriched_df.filter(isnull("gender")).select("speaker_id").distinct(),
            "Speakers are not listed",
        )
    with new_run(df.sparkSession, output) as run:
        run.write(enriched_df, by=["split"])
        run.write_report("skipped_lines", skipped_lines)
    return enriched_df


def rename_speaker_shards(df: DataFrame, output: str) -> DataFrame:
    """Write per-speaker shards as `<number>_<name>` and return the rename mapping.

    Shards that would get the same name keep their old one and are reported as `collisions`.
    """
    renames = materialize(plan_renames(df))
    final_name = when(col("collides"), col("shard")).otherwise(col("new_name"))
    renamed_df = lookup_join(
        df,
        renames.select("shard", final_name.alias("_final")),
        ["shard"],
        spread_by="row_no",
    )
    renamed_df = renamed_df.withColumn("shard", col("_final")).drop("_final")
    with new_run(df.sparkSession, output) as run:
        run.write(rebalance_if_scattered(renamed_df, ["shard"]), by=["shard"])
        run.write_report(
            "collisions", renames.filter("collides").select("shard", "new_name")
        )
    return renames


def upsert_annotations(
    batch_df: DataFrame,
    table: str,
    deliveries_per_snapshot: int = DELIVERIES_PER_SNAPSHOT,
) -> None:
    """Upsert a batch of annotations into a stored table. Reports the batch's `rows_without_id`.

    Only rows that are new or supersede the stored version are appended, as a single run, so the upsert is
    atomic and idempotent. Once `deliveries_per_snapshot` runs have accumulated, the next run is written
    as a full snapshot of the table instead, and earlier runs are never read again.
    """
    spark = batch_df.sparkSession
    applied_runs = list_runs_since_marker(spark, table, _SNAPSHOT_FILE)
    existing_df = read_runs(applied_runs) if applied_runs else None
    updates_df = merging.get_rows_to_upsert(batch_df, existing_df)
    with new_run(spark, table) as run:
        if len(applied_runs) < deliveries_per_snapshot:
            run.write(updates_df)
        else:
            run.write(
                merging.get_latest_versions(
                    existing_df.unionByName(updates_df, allowMissingColumns=True)
                )
            )
            run.write_json(
                _SNAPSHOT_FILE,
                {"replaces": [previous_run.name for previous_run in applied_runs]},
            )
        run.write_report("rows_without_id", batch_df.filter(isnull("sample_id")))


def read_latest_annotations(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest version of each sample in a table maintained by `upsert_annotations`."""
    applied_runs = list_runs_since_marker(spark, table, _SNAPSHOT_FILE)
    if not applied_runs:
        raise FileNotFoundError(f"No delivery has been applied to {table}")
    return merging.get_latest_versions(read_runs(applied_runs))


def upsert_weekly_batches(df: DataFrame, table: str) -> DataFrame:
    """Upsert the rows in one batch per UTC week of `received_at`, and return the table's final state."""
    received_at = col("received_at")
    epoch_seconds = unix_seconds(received_at)
    week_starts_df = df.select(
        epoch_seconds
        - pmod(epoch_seconds - _FIRST_MONDAY_EPOCH_SECONDS, lit(_WEEK_SECONDS))
    ).distinct()
    week_starts = [
        lit(start).cast("bigint") for (start,) in sorted(week_starts_df.collect())
    ]
    week_filters = [
        (received_at >= timestamp_seconds(s))
        & (received_at < timestamp_seconds(s + _WEEK_SECONDS))
        for s in week_starts
    ]
    for batch_df in [df.filter(week_filter) for week_filter in week_filters] or [df]:
        upsert_annotations(batch_df, table)
    return read_latest_annotations(df.sparkSession, table)
