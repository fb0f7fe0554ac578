"""Store a corpus's audio once, then append clips and merge metadata sets into it; see `sources.audio_table`."""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, isnull, lit, struct, when
from pyspark.sql.types import DataType

from vocalog.operators.audio import AudioSource, with_payload
from vocalog.operators.columns import quoted, require_columns, union_coercing_to_string
from vocalog.operators.joins import lookup_join, measured
from vocalog.plans.strict import raise_on_violations
from vocalog.session import stage
from vocalog.sources.audio_table import AudioTable, BucketSpec
from vocalog.sources.outputs import ConcurrentUpdateError, FolderSnapshot, new_run

# Roughly 1 GB per bucket for speech clips of typical length.
CLIPS_PER_BUCKET = 2000

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def store_audio(
    clips: DataFrame,
    audio_source: AudioSource,
    table: str,
    key: str = "clip_id",
    clips_per_bucket: int = CLIPS_PER_BUCKET,
) -> DataFrame:
    """Write the clips with their payload in `audio.bytes`, bucketed by `key`, which must be unique and non-null.

    Later merges and appends do not reshuffle this audio. Storing a corpus again starts a new table with no metadata sets.
    """
    require_columns(clips, [key, "clip_id", "audio"], "Storing audio")
    _require_unique_keys(clips, key)
    buckets = _plan_buckets(clips, key, clips_per_bucket)
    with new_run(clips.sparkSession, table) as run:
        buckets.write(run, _embed_payloads(clips, audio_source))
    return buckets.read(run)


def add_clips(clips: DataFrame, audio_source: AudioSource, table: str) -> DataFrame:
    """Append the clips whose key is not yet in the table, and return them. Only keys are read from the table.

    Existing clips are left unchanged and reported as `known_clips`, so the append is idempotent. New clips are cast to
    the table's schema, with nulls for missing columns, and do not appear in a metadata set until it is extended.
    Columns that are not in the table's schema are rejected, since they belong in a metadata set.
    """
    spark = clips.sparkSession
    audio_table = AudioTable.open(spark, table)
    snapshot = FolderSnapshot.of(spark, audio_table.additions_folder)
    key = audio_table.buckets.key
    existing_clips = audio_table.clips()
    require_columns(clips, [key, "clip_id", "audio"], "Adding clips")
    if unknown_columns := sorted(set(clips.columns) - set(existing_clips.columns)):
        raise ValueError(
            f"The table has no columns {unknown_columns}; drop them, and merge them as a set"
        )
    clips = clips.withColumn(
        key, _lossless_cast(key, existing_clips.schema[key].dataType)
    )
    _require_unique_keys(clips, key)

    known_keys = measured(
        clips.select(key).join(
            existing_clips.select(key).hint("merge"), key, "left_semi"
        )
    )
    new_clips = _embed_payloads(
        lookup_join(clips, known_keys, [key], "left_anti", spread_by=None), audio_source
    )
    column_exprs = {
        name: col(quoted(name)) if name in new_clips.columns else lit(None)
        for name in existing_clips.columns
    }
    conformed_df = new_clips.select(
        *(
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in existing_clips.schema
        )
    )
    with snapshot.next_run() as run:
        audio_table.buckets.write(run, conformed_df)
        run.write_report("known_clips", known_keys.rows)
        _require_latest_version(audio_table, table)
    return audio_table.buckets.read(run)


def rebuild_table(
    spark: SparkSession,
    table: str,
    remove: Column | None = None,
    clips_per_bucket: int = CLIPS_PER_BUCKET,
) -> DataFrame:
    """Rebucket a table and its metadata sets for its current size, compacted to one file per bucket, and return it.

    Appends reuse the original bucket count, so a table that has grown many times over is read with too few tasks.
    Clips matching `remove`, a predicate that can use columns from any set, are dropped along with their metadata.
    """
    snapshot = FolderSnapshot.of(spark, table)
    audio_table = AudioTable.open(spark, table)
    version = audio_table.version()
    key = audio_table.buckets.key
    clips = audio_table.clips()
    if remove is not None:
        clips = (
            audio_table.read()
            .filter(~remove.eqNullSafe(True))
            .select(*map(quoted, clips.columns))
        )
    buckets = _plan_buckets(clips, key, clips_per_bucket)
    with snapshot.next_run() as run:
        buckets.write(run, clips)
        rebuilt_table = AudioTable(run, buckets)
        for set_name, metadata in audio_table.sets().items():
            with new_run(spark, rebuilt_table.folder_of(set_name)) as set_run:
                buckets.write(
                    set_run,
                    metadata.join(
                        rebuilt_table.clips().select(key).hint("merge"),
                        key,
                        "left_semi",
                    ),
                )
        if audio_table.version() != version:
            raise ConcurrentUpdateError(
                f"{table} has got clips or metadata while it was being rebuilt"
            )
    return rebuilt_table.read()


def merge_set(
    metadata: DataFrame,
    table: str,
    set_name: str,
    id_column: str | None = None,
    strict: bool = False,
    extend: bool = False,
) -> DataFrame:
    """Add or replace the metadata set `set_name` of a table, and return the corpus with its audio and all sets.

    Expects one metadata row per key; exact duplicates are removed. With an `id_column`, a row is 'merged' only if its
    id matches the clip's; otherwise it is an 'id_mismatch' and its values are null. Differing rows with the same key are
    'conflicting' and also yield nulls. Both cases, and unmatched metadata ('no_clip'), are reported as `violations`;
    `strict` raises on them before writing. A key that cannot be cast losslessly to the table's key type is reported as
    null, with 'no_clip'. With `extend`, the metadata is upserted: clips absent from it keep their existing values.
    The merge reads only keys and ids from the stored table.
    """
    audio_table = AudioTable.open(metadata.sparkSession, table)
    folder = audio_table.folder_of(set_name)
    key = audio_table.buckets.key
    clips = audio_table.clips()
    id_columns = [id_column] if id_column else []
    require_columns(metadata, [key, *id_columns], "Merging a set")
    require_columns(clips, id_columns, "Merging a set")
    value_columns = [
        column for column in metadata.columns if column not in (key, *id_columns)
    ]
    snapshot = FolderSnapshot.of(metadata.sparkSession, folder)
    other_sets = audio_table.sets()
    previous_set = other_sets.pop(set_name, None)
    # Spark resolves column names case-insensitively.
    existing_columns = [
        column for df in (clips, *other_sets.values()) for column in df.columns
    ]
    name_counts = Counter(
        column.lower() for column in (*existing_columns, set_name, *value_columns)
    )
    if collisions := sorted(
        {
            column
            for column in (set_name, *value_columns)
            if name_counts[column.lower()] > 1
        }
    ):
        raise ValueError(f"The names {collisions} are taken; rename or drop them")

    row_struct = struct(
        (col(id_column) if id_column else lit(0)).alias("_id"),
        *map(quoted, value_columns),
    )
    distinct_df = metadata.select(
        _lossless_cast(key, clips.schema[key].dataType), row_struct.alias("row")
    ).distinct()
    metadata_by_key = distinct_df.groupBy(key).agg(
        first("row").alias("row"), count("*").alias("n_rows")
    )
    clip_ids = clips.select(
        key,
        struct((col(id_column) if id_column else lit(0)).alias("_id")).alias("clip"),
    )
    status = (
        when(isnull("clip"), "no_clip")
        .when(col("n_rows") > 1, "conflicting")
        .when(col("row._id").eqNullSafe(col("clip._id")), "merged")
        .otherwise("id_mismatch")
    )
    status_df = stage(
        metadata_by_key.join(clip_ids.hint("merge"), key, "left").select(
            key, status.alias("status"), "row"
        )
    )
    violations = status_df.filter("status != 'merged'").select(
        key, col("status").alias("problem")
    )
    if strict:
        raise_on_violations(violations, "The stored audio and the metadata disagree")
    merged_values = (
        when(col("status") == "merged", col("row")[column]).alias(column)
        for column in value_columns
    )
    updated_set = status_df.filter("status != 'no_clip'").select(
        key, col("status").alias(set_name), *merged_values
    )
    if extend and previous_set is not None:
        unchanged_df = previous_set.join(
            status_df.select(key).hint("merge"), key, "left_anti"
        )
        updated_set = union_coercing_to_string([unchanged_df, updated_set])
    with snapshot.next_run() as run:
        audio_table.buckets.write(run, updated_set)
        run.write_report("violations", violations)
        _require_latest_version(audio_table, table)
    return audio_table.read()


def _require_unique_keys(clips: DataFrame, key: str) -> None:
    counts = clips.groupBy(key).agg(count("*").alias("n_clips"))
    raise_on_violations(
        counts.filter(isnull(key) | (col("n_clips") > 1)),
        "Clips lack a key of their own",
    )


def _require_latest_version(audio_table: AudioTable, table: str) -> None:
    if AudioTable.open(audio_table.run.spark, table) != audio_table:
        raise ConcurrentUpdateError(
            f"{table} has been stored anew since this job read it"
        )


def _plan_buckets(clips: DataFrame, key: str, clips_per_bucket: int) -> BucketSpec:
    spark = clips.sparkSession
    n_buckets = max(
        math.ceil(clips.count() / clips_per_bucket),
        spark.sparkContext.defaultParallelism,
    )
    return BucketSpec(key, min(n_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING))))


def _embed_payloads(clips: DataFrame, audio_source: AudioSource) -> DataFrame:
    payload_df = with_payload(
        clips.withColumnRenamed("source", "_source"), audio_source
    )
    embedded_df = payload_df.withColumn(
        "audio", col("audio").withField("bytes", col("payload"))
    ).drop("payload", "source")
    return embedded_df.withColumnRenamed("_source", "source")


def _lossless_cast(column: str, data_type: DataType) -> Column:
    """Cast a column to `data_type`, returning null where the cast would change the value (e.g. 1.5 to 1)."""
    converted = col(column).try_cast(data_type)
    return when(converted.isNotNull(), when(converted == col(column), converted)).alias(
        column
    )
