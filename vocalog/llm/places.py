"""Join per-row results back to their source rows by position, to avoid shuffling document text.

A row's `place` is a block of a Parquet file plus the row's position in that block. It identifies rows regardless of
their ids, and lets a boolean result be stored as one bit in the block's bitmap.
"""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    coalesce,
    col,
    conv,
    explode,
    floor,
    getbit,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from vocalog.operators.joins import measured
from vocalog.session import stage

# The number of bits in a Spark bitmap.
BLOCK_ROWS = 2**15

# Other plan operators may duplicate a row, or choose non-deterministically among equal rows.
_POSITION_PRESERVING_OPERATORS = ("Project", "Filter", "SubqueryAlias")


def ensure_row_positions(docs: DataFrame) -> DataFrame:
    """Return `docs` with row positions available. Anything but a Parquet scan is staged to shared storage first."""
    if _has_row_positions(docs):
        return docs
    # Parquet does not allow duplicate column names.
    return stage(docs.toDF(*(f"column_{k}" for k in range(len(docs.columns))))).toDF(
        *docs.columns
    )


def row_position(docs: DataFrame) -> Column:
    """Return each row's `place`, or null if `docs` has no row positions (see `ensure_row_positions`)."""
    if not _has_row_positions(docs):
        return lit(None).cast("struct<block: long, position: long>").alias("place")
    metadata = docs.metadataColumn("_metadata")
    block = xxhash64(metadata["file_path"], floor(metadata["row_index"] / BLOCK_ROWS))
    return struct(
        block.alias("block"), (metadata["row_index"] % BLOCK_ROWS).alias("position")
    ).alias("place")


def with_value_by_position(
    df: DataFrame, results: DataFrame, value: Column, max_value: int = 1
) -> DataFrame:
    """Add a `mark` column with the `value` (0 to `max_value`) in `results` for each row's `place`, defaulting to 0.

    Values are encoded as bitmaps, which are broadcast if their measured size allows: 64 MB holds one bit each for 500
    million rows. Bitmaps are truncated after the last non-zero value, so small files add little overhead. Above the
    broadcast limit, rows are shuffled by block; blocks are bounded in size, so there are no hot keys.
    """
    block = col("place.block").alias("block")
    position = col("place.position")
    bit_indices = {f"bit_{k}": k for k in range(max_value.bit_length())}
    # Repartition by block first, so that tasks do not each shuffle a nearly empty partial bitmap per block.
    values = (
        results.select(block, position, value.cast("long").alias("mark"))
        .filter("mark > 0")
        .repartition("block")
    )
    set_bits = {
        name: when(getbit("mark", lit(k)) == 1, col("position"))
        for name, k in bit_indices.items()
    }
    used_bytes = (F.max("position") / 8).cast("int") + 1
    agg_exprs = (
        substring(bitmap_construct_agg(set_bits[name]), 1, used_bytes).alias(name)
        for name in bit_indices
    )
    bitmaps = measured(values.groupBy("block").agg(*agg_exprs))

    def get_row_bit(bitmap_col: str) -> Column:
        byte = conv(
            F.hex(substring(bitmap_col, (position / 8).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        return coalesce(getbit(byte, (position % 8).cast("int")), lit(0))

    join_hint = "broadcast" if bitmaps.fits else "shuffle_hash"
    joined = df.select("*", block).join(bitmaps.rows.hint(join_hint), "block", "left")
    return joined.select(
        *df.columns,
        sum(get_row_bit(name) * 2**k for name, k in bit_indices.items()).alias("mark"),
    )


def replicate_rows(
    docs: DataFrame, results: DataFrame, copies_col: str = "kept", max_copies: int = 1
) -> DataFrame:
    """Emit each full row as many times as `copies_col` specifies for its `place`. `docs` must have row positions."""
    # Nest the input columns in a `row` struct to avoid name collisions.
    packed = docs.select(row_position(docs), struct("*").alias("row"))
    selected = with_value_by_position(
        packed, results, col(copies_col), max_copies
    ).filter("mark > 0")
    if max_copies > 1:
        selected = selected.select("row", explode(sequence(lit(1), "mark")))
    return selected.select("row.*")


def select_kept_distinct(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows flagged as `kept`, deduplicated by `row_key`."""
    first_positions = (
        results.filter("kept")
        .groupBy("row_key", "kept")
        .agg(F.min("place").alias("place"))
    )
    return replicate_rows(docs, first_positions)


def _has_row_positions(docs: DataFrame) -> bool:
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in _POSITION_PRESERVING_OPERATORS and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation":
        with suppress(AnalysisException):
            return (
                "row_index"
                in docs.select(docs.metadataColumn("_metadata"))
                .schema[0]
                .dataType.names
            )
    return False
