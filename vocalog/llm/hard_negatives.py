"""Mine hard negatives for contrastive training: rows of another label scoring nearly as high as an anchor's positives.

Candidates and anchors are partitioned into blocks of bounded size. Each task sorts one candidate block by every
dimension and queries it with one anchor block using the threshold algorithm. The per-block top-k results are then
merged. The search is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from vocalog.llm.sorted_lists import SortedListIndex
from vocalog.llm.vectors import vectors_to_matrix, is_finite, quantise
from vocalog.operators.joins import lookup_join, measured
from vocalog.session import stage

BLOCK_ROWS = 2**13
BLOCK_ANCHORS = 2**15

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_TILE_KEYS = ["pool", "row_block", "anchor_block"]
_MATCH_COLUMNS = ["anchor_id", "window_id", "window_score", "id", "score"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_rows: int = BLOCK_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Return rows of `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score`, `negative_score`.

    `embeddings` must have `vec_id`, `embedding` and `label`; other columns are read only if `is_anchor` references
    them. Vectors are quantized by multiplying by `scale` and rounding down, and a row's score is its inner product with
    the anchor. An anchor's positives are the top `n_positives` other rows with its label. Each positive is paired with
    the top `n_negatives` rows of other labels that score within the inclusive `percent` range of its own score, so a
    positive scoring below zero gets none. Ties are broken by ascending id.

    Rows are dropped if the id, label or vector is null, if an element is null or non-finite, or if the squared norm
    would overflow 64 bits. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the minimum by label
    and vector. The result is empty if there are no rows or no anchors.
    """
    if (
        min(n_positives, n_negatives, block_rows, block_anchors) < 1
        or not 0 <= percent[0] < percent[1] <= 100
    ):
        raise ValueError(
            "Counts and block sizes must be at least 1, and the percentages must rise within 0 to 100"
        )
    rows = stage(_prepare_embeddings(embeddings, is_anchor, scale))
    anchors = rows.filter("is_anchor")
    sizes = (block_rows, block_anchors)

    unbounded = array(_score_window(lit(0), lit(0), lit(_LOWEST), lit(_HIGHEST)))
    positives = _search_top_k(
        rows,
        anchors.withColumn("windows", unbounded),
        col("label"),
        "id",
        n_positives,
        *sizes,
    )

    def percent_of_score(percentage: int, rounding_offset: int) -> Column:
        return call_function(
            "div",
            col("score").cast("decimal(19)") * percentage + rounding_offset,
            lit(100),
        )

    window = _score_window(
        col("id"),
        col("score"),
        percent_of_score(percent[0], 99),
        percent_of_score(percent[1], 0),
    )
    windows = (
        positives.filter("score >= 0")
        .groupBy("anchor_id")
        .agg(collect_list(window).alias("windows"))
    )
    queries = stage(
        anchors.join(windows.withColumnRenamed("anchor_id", "id").hint("merge"), "id")
    )
    global_pool = isnotnull("label")
    return _search_top_k(
        rows, queries, global_pool, "label", n_negatives, *sizes
    ).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "id AS negative_id",
        "window_score AS positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    vector = col("embedding")
    row_id = col("vec_id").cast("long")
    max_abs = (
        greatest(array_max(vector), -array_min(vector), lit(0.0)).cast("double") * scale
        + 1
    )
    squared_norm = aggregate(
        quantise(vector, scale), lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    fits_int64 = (max_abs * max_abs * size(vector) < _HIGHEST) | (
        squared_norm < _HIGHEST
    )
    valid_rows = embeddings.filter(
        row_id.isNotNull() & isnotnull("label") & is_finite(vector) & fits_int64
    )
    row = struct("label", vector, coalesce(is_anchor, lit(False)).alias("is_anchor"))
    deduped = valid_rows.groupBy(row_id.alias("id")).agg(F.min(row).alias("row"))
    return deduped.select(
        "id",
        "row.label",
        quantise(col("row.embedding"), scale).alias("vector"),
        "row.is_anchor",
    )


def _score_window(
    window_id: Column, score: Column, low: Column, high: Column
) -> Column:
    fields = {"id": window_id, "score": score, "low": low, "high": high}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _search_top_k(
    rows: DataFrame,
    anchors: DataFrame,
    pool: Column,
    exclude_by: str,
    k: int,
    block_rows: int,
    block_anchors: int,
) -> DataFrame:
    """Return the top `k` rows per anchor and score window in its `pool`, skipping rows with its `exclude_by` value."""
    rows = rows.select(
        pool.alias("pool"), "id", "vector", col(exclude_by).alias("unlike")
    )
    anchors = anchors.select(
        pool.alias("pool"), "id", "vector", col(exclude_by).alias("unlike"), "windows"
    )
    combined = rows.selectExpr("pool", "false AS asks").union(
        anchors.selectExpr("pool", "true AS asks")
    )
    block_counts = measured(
        combined.groupBy("pool")
        .agg(
            (count_if(~col("asks")) / block_rows).alias("row_blocks"),
            ceil(count_if("asks") / block_anchors).alias("anchor_blocks"),
        )
        .filter("anchor_blocks > 0")
    )
    n_partitions = (
        block_counts.rows.selectExpr("ceil(sum(row_blocks * anchor_blocks))").first()[0]
        or 1
    )

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        block_id = pmod(xxhash64("id"), ceil(f"{block_col}s"))
        other_block_ids = explode(sequence(lit(0), ceil(f"{other_block_col}s") - 1))
        with_counts = lookup_join(df, block_counts, ["pool"], "inner", spread_by="id")
        replicated = with_counts.select(
            *df.columns,
            block_id.alias(block_col),
            other_block_ids.alias(other_block_col),
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references in cogroup.
        return (
            replicated.toDF(*replicated.columns)
            .repartition(n_partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    def search_tile(block: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(list(_top_k_in_block(block, queries, k)), names=_MATCH_COLUMNS)

    tiles = group_by_tile(rows, "row_block", "anchor_block").cogroup(
        group_by_tile(anchors, "anchor_block", "row_block")
    )
    matches = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
        desc("score"), "id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _top_k_in_block(block: pa.Table, anchors: pa.Table, k: int) -> np.ndarray:
    """Return one tile's top `k` matches per anchor and score window, with one array row per `_MATCH_COLUMNS` entry."""
    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if not len(block) or not len(anchors):
        return matches[0]
    block = block.sort_by("id")
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, anchors)
        ),
    )
    ids = block["id"].to_numpy()
    queries = vectors_to_matrix(anchors["vector"], n_dims)
    index = SortedListIndex(
        vectors_to_matrix(block["vector"], n_dims), int(abs(queries).sum(axis=1).max())
    )
    keys = block["unlike"].unique()
    row_keys, anchor_keys = (
        pc.index_in(table["unlike"], keys).fill_null(-1).to_numpy()
        for table in (block, anchors)
    )
    fields = np.stack(
        [field.to_numpy() for field in pc.list_flatten(anchors["windows"]).flatten()]
    )
    windows = np.split(
        fields,
        pc.list_value_length(anchors["windows"]).to_numpy().cumsum()[:-1],
        axis=1,
    )
    for anchor_id, vector, anchor_key, anchor_windows in zip(
        anchors["id"].to_numpy(), queries, anchor_keys, windows
    ):
        window_ids, window_scores, lows, highs = anchor_windows
        top_k = index.best(vector, lows, highs, k, excluded=row_keys == anchor_key)
        query_columns = (
            np.full(len(top_k.rows), anchor_id),
            window_ids[top_k.windows],
            window_scores[top_k.windows],
        )
        matches.append(np.stack([*query_columns, ids[top_k.rows], top_k.scores]))
    return np.hstack(matches)
