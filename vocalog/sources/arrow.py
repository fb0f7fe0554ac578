"""Reader for folders of Arrow IPC files (random-access or streaming format), which Spark cannot read natively."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from vocalog.sources.filesystem import open_in_task
from vocalog.sources.tree import list_tree

ARROW_EXTENSION = ".arrow"
BYTES_PER_TASK = 128 * 2**20
# Each row's source position. Sorting by these columns restores the row order within each file.
POSITION_COLUMNS = ("_file", "_batch", "_row")


def _open(
    source: pa.NativeFile,
) -> pa.RecordBatchFileReader | pa.RecordBatchStreamReader:
    is_random_access = source.read(6) == b"ARROW1"
    source.seek(0)
    return pa.ipc.open_file(source) if is_random_access else pa.ipc.open_stream(source)


def _read_file_chunk(
    path: str, chunk_index: int, n_chunks: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (batch index, record batch) pairs for one chunk of a file."""
    fs, fs_path = open_in_task(path)
    with fs.open_input_file(fs_path) as source:
        reader = _open(source)
        if isinstance(reader, pa.RecordBatchFileReader):
            n_batches = reader.num_record_batches
            for batch_index in range(
                n_batches * chunk_index // n_chunks,
                n_batches * (chunk_index + 1) // n_chunks,
            ):
                yield batch_index, reader.get_batch(batch_index)
        elif chunk_index == 0:
            # The streaming format has no index, so a single task reads all batches sequentially.
            yield from enumerate(reader)


def read_arrow_files(
    spark: SparkSession, folder: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read a folder's `.arrow` files, which must share a schema, and append `POSITION_COLUMNS`."""
    tree = list_tree(spark, folder, max_depth=1)
    files_df = tree.files(ARROW_EXTENSION).withColumn(
        "path", concat(lit(f"{tree.folder.root}/"), "path")
    )
    first_path, total_bytes = files_df.agg(F.min("path"), F.sum("size_bytes")).first()
    if first_path is None:
        raise FileNotFoundError(f"No Arrow file in {folder}")
    fs, fs_path = open_in_task(first_path)
    with fs.open_input_file(fs_path) as source:
        file_schema = from_arrow_schema(
            _open(source).schema, prefer_timestamp_ntz=True
        ).toNullable()
    schema = (
        file_schema.add("_file", "string").add("_batch", "long").add("_row", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(
        chunk_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            row for chunk_batch in chunk_batches for row in chunk_batch.to_pylist()
        ):
            for batch_index, batch in _read_file_chunk(
                chunk["path"], chunk["piece"], chunk["n_pieces"]
            ):
                positions = [
                    pa.repeat(chunk["path"], len(batch)),
                    pa.repeat(batch_index, len(batch)),
                    np.arange(len(batch)),
                ]
                yield pa.record_batch(
                    batch.columns + positions,
                    names=[*batch.column_names, *POSITION_COLUMNS],
                ).cast(arrow_schema)

    chunks_df = files_df.withColumn(
        "n_pieces", greatest(ceil(col("size_bytes") / bytes_per_task), lit(1))
    )
    chunks_df = chunks_df.withColumn(
        "piece", explode(sequence(lit(0), col("n_pieces") - 1))
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // bytes_per_task)
    return chunks_df.repartitionByRange(n_tasks, "path", "piece").mapInArrow(
        read_chunks, schema
    )
