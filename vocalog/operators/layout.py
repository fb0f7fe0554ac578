"""Partitioning and file layout helpers that use the data to decide whether a shuffle is worth its cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    spark_partition_id,
    xxhash64,
)

from vocalog.operators.joins import lookup_join, get_rows_per_salt
from vocalog.operators.ranking import with_running_total
from vocalog.session import materialize_and_sum

# Rows count as co-located if writing without a shuffle produces at most this multiple of the minimum file count.
_MAX_EXTRA_FILES = 2
_SMALL_TASK_COUNT = 3
# Smaller ranges would produce tiny files, and Spark only coalesces partitions whose count it chose itself.
_MIN_ROWS_PER_RANGE = 1000


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Return large inputs unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() <= n_cores else df
    )


def _restore_row_order(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Restore `row_no` order, if present. This is free because the writer sorts by the partition columns anyway."""
    return (
        df.sortWithinPartitions(*partition_cols, "row_no")
        if "row_no" in df.columns
        else df
    )


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Co-locate the rows of each output partition. Spark splits large partitions across several tasks."""
    return _restore_row_order(df.hint("rebalance", *partition_cols), partition_cols)


def sort_for_write(
    df: DataFrame,
    partition_col: str,
    position_col: str,
    sizes: DataFrame | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Repartition and sort so that each output partition's files, read in name order, are ordered by `position_col`.

    Range partitioning computes the input a second time to sample boundaries. Zero-based positions can be split
    evenly without that pass. If positions are global, pass their exclusive upper bound as `n_rows`. If they restart
    in each output partition, pass `sizes` with the `n_rows` for each value of `partition_col`.
    """
    if sizes is not None:
        sizes, n_rows = materialize_and_sum(sizes, col("n_rows"))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, math.ceil(n_rows / get_rows_per_salt(df)))
    if n_rows < n_tasks * _MIN_ROWS_PER_RANGE:
        return df.repartitionByRange(partition_col, position_col).sortWithinPartitions(
            partition_col, position_col
        )
    rank = col(position_col)
    if sizes is not None:
        cumulative_df = with_running_total(sizes, [], [partition_col], col("n_rows"))
        offsets_df = cumulative_df.select(
            partition_col, col("weight_before").alias("_range_start")
        )
        df = lookup_join(df, offsets_df, [partition_col], spread_by=position_col)
        rank = col("_range_start") + rank
    partition_id = floor(rank / math.ceil(n_rows / n_tasks)).cast("int")
    return (
        df.repartitionById(n_tasks, partition_id)
        .drop("_range_start")
        .sortWithinPartitions(partition_col, position_col)
    )


def rebalance_if_scattered(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Apply `rebalance_for_write` unless the rows are already co-located.

    Shards read from their own files are co-located, so shuffling them would move the whole corpus
    needlessly. The check costs one scan of `partition_cols`, so use this only if `df` is cheap to compute.
    """
    assignments_df = df.select(*partition_cols).withColumn(
        "_task", spark_partition_id()
    )
    n_files, n_dirs, n_tasks = assignments_df.agg(
        *(
            hll_sketch_estimate(hll_sketch_agg(xxhash64(*keys)))
            for keys in (assignments_df.columns, partition_cols, ["_task"])
        )
    ).first()
    # A few tasks writing many directories would be bottlenecked on file creation, which can run on all cores.
    has_low_parallelism = n_tasks <= _SMALL_TASK_COUNT < n_dirs
    return (
        rebalance_for_write(df, partition_cols)
        if has_low_parallelism or n_files > _MAX_EXTRA_FILES * (n_dirs + n_tasks)
        else df
    )
