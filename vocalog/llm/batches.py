"""Apply a function to a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `BATCH_BYTES` of `text`. A slice may exceed this by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts, lengths = np.unique(
            (sizes.cumsum() - sizes) // BATCH_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def map_texts(
    df: DataFrame,
    make_batch_fn: Callable[[], Callable[[list], Sequence]],
    added_schema: str,
) -> DataFrame:
    """Replace the non-null `text` column with the columns in the DDL string `added_schema`, without a shuffle.

    `make_batch_fn` runs once per task and returns a function that maps a list of texts to one array per added column.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(passthrough_fields + StructType.fromDDL(added_schema).fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for batch in split_batches(batches):
            columns = [
                *batch.drop_columns("text").columns,
                *batch_fn(batch["text"].to_pylist()),
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
