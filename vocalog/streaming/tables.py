"""Streaming file sources and table sinks. Each table has its own checkpoint, so its query resumes after a restart."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vocalog.operators.columns import rename
from vocalog.session import PORTABLE_TIMESTAMPS_CONF, defaults, is_local
from vocalog.sources import filesystem
from vocalog.sources.datasets import corpus_name, with_source_columns
from vocalog.sources.outputs import (
    CHANGES_LAYOUT_FILE,
    EPOCH_MARKER_PREFIX,
    restore_partition_columns,
    get_current_epoch,
    epoch_folder,
    read_changes,
)

_POLL_SECONDS = 1


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path`, which may be a directory or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pattern = filesystem.escape_glob(path.rstrip("/"))
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return reader.parquet(pattern)


def read_shard_stream(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream incoming shards using `schema`, or the merged schema of the existing shards if none is given.

    Like `read_dataset`, this renames columns and adds source columns. If there is no `received_at` column,
    it is added from the file modification time.
    """
    if schema is None and not (
        filesystem.is_file(spark, path) or filesystem.glob_exists(spark, path, "[^_.]*")
    ):
        raise FileNotFoundError(
            f"{path} holds no shard yet whose columns could be taken; give a schema"
        )
    read_schema = (
        schema
        or spark.read.option("mergeSchema", True)
        .parquet(filesystem.escape_glob(path))
        .schema
    )
    df = with_source_columns(
        rename(read_stream(spark, path, read_schema), renames or {}), corpus_name(path)
    )
    modified_at = col("_metadata.file_modification_time")
    return (
        df if "received_at" in df.columns else df.withColumn("received_at", modified_at)
    )


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_columns`, regardless of how far apart the duplicates arrive.

    Unlike a batch job, a streaming query shuffles every duplicate to the task that holds the state for its key,
    so identical rows within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only streaming sink with exactly-once semantics."""

    rows: DataFrame
    folder: str
    by: Sequence[str] = ()

    def writer(self) -> DataStreamWriter:
        return (
            self.rows.writeStream.format("parquet")
            .partitionBy(*self.by)
            .options(
                path=f"{self.folder}/data", checkpointLocation=f"{self.folder}/progress"
            )
        )

    def read(self) -> DataFrame:
        df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.folder}/data"
        )
        return restore_partition_columns(df, self.rows.columns, self.by)

    def read_stream(self) -> DataFrame:
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            f"{self.folder}/data"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read upsert sink that holds the latest row for each key of a streaming aggregation.

    Each micro-batch appends only its changed rows, and reads return the latest row per key. Replaying a batch
    after a restart is idempotent because it writes the same rows. Every `batches_per_epoch` batches, the
    current rows are compacted into a new epoch directory, and readers skip the older ones.
    """

    rows: DataFrame
    folder: str
    key: Sequence[str]
    batches_per_epoch: int = 50

    def writer(self) -> DataStreamWriter:
        spark = self.rows.sparkSession
        data_path = f"{self.folder}/data"

        def write_batch(df: DataFrame, batch_id: int, epoch: int) -> None:
            versioned_df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            versioned_df.write.parquet(epoch_folder(data_path, epoch), mode="append")

        def append_changes(changes_df: DataFrame, batch_id: int) -> None:
            epoch = get_current_epoch(spark, data_path)
            if batch_id >= epoch + self.batches_per_epoch:
                epoch = batch_id
                write_batch(
                    read_changes(changes_df.sparkSession, data_path),
                    batch_id - 1,
                    epoch,
                )
                filesystem.create_marker(
                    spark, f"{data_path}/{EPOCH_MARKER_PREFIX}{epoch}"
                )
            write_batch(changes_df, batch_id, epoch)

        layout_path = f"{data_path}/{CHANGES_LAYOUT_FILE}"
        if not filesystem.exists(spark, layout_path):
            filesystem.write_json(
                spark,
                layout_path,
                {"schema": self.rows.schema.jsonValue(), "key": list(self.key)},
            )
        stream_writer = self.rows.writeStream.outputMode("update").foreachBatch(
            append_changes
        )
        return stream_writer.option("checkpointLocation", f"{self.folder}/progress")

    def read(self) -> DataFrame:
        return read_changes(self.rows.sparkSession, f"{self.folder}/data")


Table = AppendTable | KeyedTable


def run_streams(
    tables: Sequence[Table],
    every: str | None = None,
    then: Callable[[], Table] | None = None,
) -> None:
    """Process all available files and return, or keep running if `every` is a trigger interval such as '1 minute'.

    `then` builds a downstream table that reads from the others and therefore starts after them.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []

    def start_query(table: Table) -> None:
        spark = table.rows.sparkSession
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with defaults(
            spark, PORTABLE_TIMESTAMPS_CONF | (local_conf if is_local(spark) else {})
        ):
            queries.append(table.writer().trigger(**trigger).start())

    def await_queries() -> None:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass

    try:
        for table in tables:
            start_query(table)
        if then:
            if not every:
                await_queries()
            start_query(then())
        await_queries()
    finally:
        for query in queries:
            query.stop()
