"""A data source that writes one file per row and lists only the files from tasks that Spark commits.

A task writes each file atomically, records it in a hidden part file of the listing, and returns that part's name in its
commit message. The job commit then publishes the part from one successful attempt per task. Failed, lost and duplicate
attempts add no entries, and a failed job publishes none.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain
from weakref import WeakSet

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import LongType, StructField, StructType

from vocalog.session import SMALL_ARROW_BATCHES_CONF, defaults
from vocalog.sources.filesystem import (
    escape_glob,
    open_in_task,
    qualify_path,
    write_atomically,
)

_NAME, _CONTENT = "_file_name", "_file_content"
_registered_sessions = WeakSet()


def write_files(
    df: DataFrame,
    name: Column,
    content: Column,
    folder: str,
    listing_path: str,
    keep_columns: list,
) -> DataFrame:
    """Write each row's `content` to `<folder>/<name>`, and return the file listing stored at `listing_path`.

    The listing has `keep_columns` and `n_bytes` for every row. Rows with null content write no file and have a null size.
    """
    spark = df.sparkSession
    _register_file_sink(spark)
    writer = df.select(
        name.alias(_NAME), content.alias(_CONTENT), *keep_columns
    ).write.format(FileSink.name())
    with defaults(spark, SMALL_ARROW_BATCHES_CONF):
        writer.save(
            mode="append",
            folder=qualify_path(spark, folder),
            listing=qualify_path(spark, listing_path),
        )
    schema = StructType(
        [*df.select(*keep_columns).schema, StructField("n_bytes", LongType())]
    )
    return spark.read.schema(schema).parquet(escape_glob(listing_path))


def _register_file_sink(spark: SparkSession) -> None:
    # Spark resolves Python data sources in the thread's active session, not in the DataFrame's session.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    if spark not in _registered_sessions:
        spark.dataSource.register(FileSink)
        _registered_sessions.add(spark)


class FileSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "vocalog_files"

    def writer(self, schema: StructType, overwrite: bool) -> "FileWriter":
        return FileWriter(self.options["folder"], self.options["listing"])


@dataclass(frozen=True)
class ListingPart(WriterCommitMessage):
    """Commit message with the name of the listing part written by a task attempt, or None if the task had no rows."""

    name: str | None


@dataclass(frozen=True)
class FileWriter(DataSourceArrowWriter):
    folder: str
    listing: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ListingPart:
        listing_batches = self._write_files(iterator)
        if (first_batch := next(listing_batches, None)) is None:
            return ListingPart(None)
        (fs, listing_path), part_name = (
            open_in_task(self.listing),
            f"part-{uuid.uuid4().hex}",
        )
        fs.create_dir(listing_path)
        with fs.open_output_stream(
            f"{listing_path}/.{part_name}"
        ) as sink, pq.ParquetWriter(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], listing_batches):
                writer.write_batch(batch)
        return ListingPart(part_name)

    def commit(self, messages: list[ListingPart]) -> None:
        fs, listing_path = open_in_task(self.listing)
        fs.create_dir(listing_path)
        for part_name in filter(None, (message.name for message in messages)):
            fs.move(
                f"{listing_path}/.{part_name}", f"{listing_path}/{part_name}.parquet"
            )

    def _write_files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(self.folder)
        create_folder = cache(fs.create_dir)
        create_folder(root)

        def write_file(name: str, content: pa.Buffer) -> int:
            if not name or ".." in name.split("/"):
                raise ValueError(
                    f"The file name {name!r} leads out of the output folder"
                )
            create_folder(f"{root}/{name}".rsplit("/", 1)[0])
            write_atomically(fs, f"{root}/{name}", content)
            return content.size

        for batch in batches:
            files = zip(batch[_NAME].to_pylist(), batch[_CONTENT])
            sizes = [
                write_file(name, content.as_buffer()) if content.is_valid else None
                for name, content in files
            ]
            yield batch.drop_columns([_NAME, _CONTENT]).append_column(
                "n_bytes", pa.array(sizes, pa.int64())
            )
