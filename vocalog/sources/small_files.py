"""Helpers for tables partitioned by high-cardinality columns (shard, speaker), where per-file overhead dominates.

Spark lists these tables with one task per directory. On a mounted file system, Hadoop without its native library also
spawns a process for every directory, file and checksum it creates, so tasks write with Arrow there instead.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    lit,
    monotonically_increasing_id,
    nullif,
    to_json,
)

from vocalog.operators.columns import quoted
from vocalog.session import defaults
from vocalog.sources.filesystem import create_marker, exists, open_in_task, qualify_path

_LISTING_TASKS_PER_CORE = 2
_ROW_GROUP_BYTES = 32 * 2**20
_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"
_CODECS = {"snappy", "gzip", "zstd"}
_PRIMITIVE_TYPES = {
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp",
}
# Columns with few distinct values, which produce large partitions.
_LOW_CARDINALITY_COLUMNS = {"corpus", "split"}
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER, _ARRIVAL = "_folder_key", "_arrival_no"


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to a few tasks per core for readers created in this context."""
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    )


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new Parquet table partitioned by the given columns, without a shuffle."""
    if _should_write_with_arrow(df, path, partition_by):
        _write_with_arrow(df, qualify_path(df.sparkSession, path), list(partition_by))
    else:
        df.write.partitionBy(*partition_by).parquet(path)


def _should_write_with_arrow(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> bool:
    """Return whether small rows go to many partitions on a mounted file system and Arrow can match Spark's output."""
    spark, dtypes = df.sparkSession, dict(df.dtypes)
    return (
        not _LOW_CARDINALITY_COLUMNS.issuperset(partition_by)
        and all(dtypes.get(name) == "string" for name in partition_by)
        and _PRIMITIVE_TYPES.issuperset(dtypes.values())
        and len(partition_by)
        < len({name.lower() for name in dtypes})
        == len(df.columns)
        and spark.conf.get(_CODEC_CONF_KEY) in _CODECS
        and spark.conf.get("spark.sql.parquet.outputTimestampType")
        == "TIMESTAMP_MICROS"
        and spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
        and qualify_path(spark, path).startswith("file:")
        and not exists(spark, path)
    )


def _write_with_arrow(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write hidden temporary files, then commit only those from successful task attempts once the job completes."""
    codec = df.sparkSession.conf.get(_CODEC_CONF_KEY)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), folders = open_in_task(path), []
        file_name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.{codec}.parquet"
        for folder, slices in groupby(
            _split_batches_by_partition(batches, partition_by), itemgetter(0)
        ):
            row_groups = _iter_row_groups(map(itemgetter(1), slices))
            first_group = next(row_groups)
            fs.create_dir(f"{root}/{folder}")
            options = {
                "filesystem": fs,
                "compression": codec,
                "store_schema": False,
                "write_page_checksum": True,
            }
            with pq.ParquetWriter(
                f"{root}/{folder}/.{file_name}.part", first_group.schema, **options
            ) as writer:
                for row_group in chain([first_group], row_groups):
                    writer.write_table(row_group)
            folders.append(folder)
        if folders:
            yield pa.record_batch({"name": [file_name], "folders": [folders]})

    keyed_df = df.withColumns(
        {_FOLDER: to_json(array(*(nullif(quoted(c), lit("")) for c in partition_by)))}
    )
    sorted_df = keyed_df.withColumn(
        _ARRIVAL, monotonically_increasing_id()
    ).sortWithinPartitions(_FOLDER, _ARRIVAL)
    fs, root = open_in_task(path)
    for name, folders in (
        sorted_df.drop(_ARRIVAL)
        .mapInArrow(write_batches, "name string, folders array<string>")
        .collect()
    ):
        for folder in folders:
            fs.move(f"{root}/{folder}/.{name}.part", f"{root}/{folder}/{name}")
    create_marker(df.sparkSession, f"{path}/_SUCCESS")


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch], partition_by: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at partition boundaries, yielding each slice with its Hive-style partition path."""

    def escape(text: str) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    for batch in batches:
        data = batch.drop_columns([_FOLDER, *partition_by])
        ends = pc.run_end_encode(batch[_FOLDER]).run_ends.to_pylist()
        for start, end in zip([0, *ends], ends):
            segments = (
                f"{escape(c)}={escape(batch[c][start].as_py() or _HIVE_DEFAULT_PARTITION)}"
                for c in partition_by
            )
            yield "/".join(segments), data[start:end]


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
