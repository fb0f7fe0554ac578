"""Digest-based change detection, so callers do not have to specify which clips have changed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, isnull, lit, to_json, when, xxhash64

from vocalog.operators.columns import quoted, union
from vocalog.session import materialize_and_sum

DIGEST_COLUMN = "_digest"


def digest(*values: Column | str) -> Column:
    """Return a 64-bit hash that is only ever compared with the same clip's previous hash.

    Null flags are hashed too, because Spark's hash skips nulls.
    """
    return xxhash64(
        lit(len(values)), *(part for value in values for part in (value, isnull(value)))
    )


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return the `digest` of the `columns` present in `df`, or of all its columns by default."""
    fields = [
        (quoted(name), dtype)
        for name, dtype in sorted(df.dtypes)
        if columns is None or name in columns
    ]
    return digest(
        *(to_json(name) if "map<" in dtype else name for name, dtype in fields)
    )


def compute_clip_digests(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Compute one digest per `clip_id` over all its rows, ignoring row order and duplicates."""
    row_digests = df.select(
        "clip_id", row_digest(df, columns).alias(output_column)
    ).distinct()
    return row_digests.groupBy("clip_id").agg(
        bit_xor(output_column).alias(output_column)
    )


def compute_incrementally(
    input_df: DataFrame,
    stored_df: DataFrame | None,
    compute_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return a result for each `clip_id` and `DIGEST_COLUMN` in `input_df`, and the number of newly computed results.

    Stored results with a matching digest are reused. `compute_fn` receives the remaining rows, if any, and returns
    results keyed by `clip_id`. A clip with no result gets nulls, so it is not retried until it changes.
    """
    join_keys = ["clip_id", DIGEST_COLUMN]
    pending_df, n_pending = materialize_and_sum(
        input_df if stored_df is None else input_df.join(stored_df, join_keys, "anti"),
        lit(1),
    )
    result_dfs = (
        [] if stored_df is None else [stored_df.join(input_df, join_keys, "semi")]
    )
    if n_pending or not result_dfs:
        result_dfs.insert(
            0,
            pending_df.select(*join_keys).join(
                compute_fn(pending_df.drop(DIGEST_COLUMN)), "clip_id", "left"
            ),
        )
    return union(result_dfs).select(*result_dfs[0].columns), n_pending


def with_change_status(
    df: DataFrame, previous_df: DataFrame | None, digest_column: str
) -> DataFrame:
    """Add a `change` column ('new', 'changed' or 'unchanged') by comparing `digest_column` with `previous_df`."""
    if previous_df is None:
        return df.withColumn("change", lit("new"))
    previous_digests = previous_df.select(
        "clip_id", col(digest_column).alias("_before")
    )
    change = when(isnull("_before"), "new").when(
        col("_before") != col(digest_column), "changed"
    )
    return (
        df.join(previous_digests, "clip_id", "left")
        .withColumn("change", change.otherwise("unchanged"))
        .drop("_before")
    )
