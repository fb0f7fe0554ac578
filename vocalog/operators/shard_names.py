"""Operators for single-speaker shards whose file names encode the speaker's ID and name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    count,
    element_at,
    explode,
    lit,
    when,
)

from vocalog.functions.paths import SHARD_SUFFIX, split_shard_name

_SHARD_NAME_COLUMN = "_shard_name"


def to_numbered_name(shard: Column) -> Column:
    """Convert names with three or more parts, like `<name>_voice_<number>`, to `<number>_<name>`; keep others as is."""
    parts = split_shard_name(shard)
    numbered_name = concat(element_at(parts, -1), lit("_"), parts[0], lit(SHARD_SUFFIX))
    return when(array_size(parts) >= 3, numbered_name).otherwise(shard)


def plan_renames(df: DataFrame) -> DataFrame:
    """Return each shard's new name from `to_numbered_name` and whether it collides with another shard's."""
    is_renamed = array_size(split_shard_name(col("shard"))) >= 3
    shards_df = (
        df.groupBy("shard")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {"new_name": to_numbered_name(col("shard")), "renamed": is_renamed}
        )
    )
    collisions_df = shards_df.groupBy("new_name").agg(
        (count("*") > 1).alias("collides")
    )
    return shards_df.join(collisions_df, "new_name").select(
        "shard", "new_name", "renamed", "collides", "n_rows"
    )


def with_file_speaker(df: DataFrame, shard_name: Column | None = None) -> DataFrame:
    """Add `file_speaker_id`, `speaker_name` and `folder`; null unless the shard's name is `<number>_<name>`.

    `shard_name` overrides the `shard` column. Catalyst would inline the expression at every use, evaluating it dozens
    of times per row, so a single-element array is exploded to evaluate it only once.
    """
    if shard_name is not None:
        df = df.withColumn(_SHARD_NAME_COLUMN, explode(array(shard_name)))
    parts = split_shard_name(col("shard" if shard_name is None else _SHARD_NAME_COLUMN))
    id_and_name = when(array_size(parts) == 2, parts)
    speaker_columns = {
        "file_speaker_id": id_and_name[0],
        "speaker_name": id_and_name[1],
        "folder": array_join(id_and_name, "_"),
    }
    return df.withColumns(speaker_columns).drop(_SHARD_NAME_COLUMN)
