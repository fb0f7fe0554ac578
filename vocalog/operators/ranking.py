"""Per-group ranking and running aggregates that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from vocalog.operators.joins import lookup_join
from vocalog.session import materialize


def with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
) -> DataFrame:
    """Add the aggregate of `value` over the group's preceding rows (`before`) and over the whole group (`overall`).

    Rows are range partitioned into similar sizes, so a large group spans many partitions. Each range is
    aggregated separately and combined with the preceding ranges; either argument to `combine` may be null.
    Range boundaries are sampled, so the partition assignment is materialized before it is used.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *sort_cols).withColumn(
            "_range", struct(*group_cols, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(col("_range")[key] for key in group_cols))
    preceding_ranges = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_partials = aggregate(col("_part"))
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(aggregate(value).alias("_part"))
        .select(
            "_range",
            merged_partials.over(preceding_ranges).alias("_offset"),
            merged_partials.over(group_window).alias("overall"),
        )
    )
    running_agg = combine(col("_offset"), aggregate(value).over(preceding_rows))
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumn("before", running_agg)
        .drop("_range", "_offset")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows (`weight_before`) and all its rows (`group_weight`)."""
    cumulative_df = with_running_aggregate(
        df,
        group_cols,
        sort_cols,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
        weight,
    )
    return cumulative_df.withColumnsRenamed(
        {"before": "weight_before", "overall": "group_weight"}
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    counter: str | None = None,
) -> DataFrame:
    """Add `position`, a zero-based row number within each group.

    If rows that tie on `sort_cols`, such as those in one file block, have a consecutive `counter` column,
    only the blocks are ranked and individual rows are not sorted. Block keys must not be null.
    """
    if counter is None:
        ranked_df = with_running_total(df, group_cols, sort_cols, lit(1))
        return ranked_df.withColumnRenamed("weight_before", "position").drop(
            "group_weight"
        )
    df = materialize(df)
    block_keys = [*group_cols, *sort_cols]
    blocks_df = df.groupBy(*block_keys).agg(
        F.min(counter).alias("_first"), count("*").alias("_n_rows")
    )
    ranked_df = with_running_total(blocks_df, group_cols, sort_cols, col("_n_rows"))
    offsets_df = ranked_df.select(
        *block_keys, (col("weight_before") - col("_first")).alias("_shift")
    )
    joined_df = lookup_join(df, offsets_df, block_keys, spread_by=counter)
    return joined_df.withColumn("position", col(counter) + col("_shift")).drop("_shift")


def limit_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with their zero-based `position`.

    For small limits, Spark applies a window group limit to each input partition before the shuffle. Larger
    limits would send an entire group to one task, so rows are numbered using range partitioning instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit >= threshold:
        return with_position(df, group_cols, sort_cols).filter(col("position") < limit)
    ranked_df = df.withColumn(
        "position",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols)),
    )
    return ranked_df.filter(col("position") <= limit).withColumn(
        "position", col("position").cast("long") - 1
    )
