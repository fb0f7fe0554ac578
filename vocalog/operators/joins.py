"""Skew-resistant joins for data where one speaker, shard, word or file accounts for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from vocalog.session import materialize_and_sum

BROADCAST_BYTES_SETTING = "spark.vocalog.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.vocalog.rowsPerSalt"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_ROWS_PER_SALT = 200_000
SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame and its estimated in-memory size as a hash table."""

    rows: DataFrame
    n_bytes: int

    @property
    def fits(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)


def measured(df: DataFrame) -> SizedTable:
    return SizedTable(*materialize_and_sum(df, estimate_row_bytes(df)))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str | None,
) -> DataFrame:
    """Join a lookup table that has one row per join key. `how` is left, inner, left_semi or left_anti.

    The lookup is materialized once and broadcast if its estimated size is within the threshold.
    Otherwise, skewed keys are salted using the `spread_by` column. Pass `spread_by=None` if
    the join key is unique in `df`.
    """
    lookup = lookup if isinstance(lookup, SizedTable) else measured(lookup)
    if lookup.fits:
        joined_df = df.join(broadcast(lookup.rows), list(on), how)
    elif spread_by is None:
        joined_df = df.join(lookup.rows.hint("merge"), list(on), how)
    else:
        return salted_join(df, lookup.rows, on, how, spread_by=spread_by)
    return _restore_column_order(df, joined_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join that salts skewed keys. Intended for lookups about as large as `df`.

    To avoid an extra pass over `df`, pass precomputed `counts` with each join key and its `n_rows`.
    """
    left_df, right_df = _salt_skewed_keys(df, lookup_df, on, spread_by, counts)
    # Force a sort-merge join: Spark estimates size from compressed files, so an automatic broadcast is unsafe.
    return _restore_column_order(
        df,
        left_df.join(right_df.hint("merge"), [*on, SALT_COLUMN], how).drop(SALT_COLUMN),
    )


def get_rows_per_salt(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def _salt_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides that splits each hot key, including null, into buckets.

    Only lookup rows with hot keys are replicated. The salt is a hash of `spread_by`, so partitioning is
    deterministic across task retries. If the hot key list is itself too large to broadcast, it is sort-merge
    joined as a materialized table, which lets adaptive query execution split the skewed partitions.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in on))
    rows_per_salt = get_rows_per_salt(df)
    source_df, row_count = (
        (df, count("*"))
        if counts is None
        else (counts.filter(col("n_rows") > rows_per_salt), F.sum("n_rows"))
    )
    hot_keys = measured(
        source_df.groupBy(key_hash.alias("_hot_key"))
        .agg(ceil(row_count / rows_per_salt).alias("_n_salts"))
        .filter(col("_n_salts") > 1)
    )
    if not hot_keys.n_bytes:
        return df.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    hot_keys_df = hot_keys.rows.hint("broadcast" if hot_keys.fits else "merge")
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(hot_keys_df, key_hash == col("_hot_key"), "left")
        return joined_df.withColumn(SALT_COLUMN, salt).drop("_hot_key", "_n_salts")

    left_df = add_salt(df, pmod(xxhash64(spread_by), n_salts))
    right_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return left_df, right_df


def _restore_column_order(df: DataFrame, joined_df: DataFrame) -> DataFrame:
    return joined_df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys(df.columns + joined_df.columns))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: fixed overhead plus its string, binary and nested values."""
    sizes = [lit(16 + 16 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(coalesce(octet_length(field.name), lit(0)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(coalesce(octet_length(to_json(field.name)), lit(0)))
    return reduce(add, sizes)
