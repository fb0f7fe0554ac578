"""Equal-frequency binning with exact quantiles, approximate quantiles and mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log1p,
    percentile_approx,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from vocalog.functions.bins import equal_width_edges, label
from vocalog.functions.numbers import present, integer_divide
from vocalog.operators.columns import unpivot_measures
from vocalog.operators.joins import lookup_join
from vocalog.operators.ranking import with_running_total
from vocalog.session import materialize

# Histogram cells have equal width on a log scale: each spans about 0.05% of its value, and fewer than
# three million cover all finite doubles.
_CELLS_PER_LOG_UNIT = 2048
# KLL sketch size for a rank error of about 0.35%.
_SKETCH_SIZE = 800


def _quantile_position(
    n_values: Column, edge_no: Column, n_classes: int
) -> tuple[Column, Column]:
    """Return the lower rank and interpolation fraction for quantile `edge_no / n_classes`."""
    scaled_rank = (n_values - 1) * edge_no
    return integer_divide(scaled_rank, n_classes), (scaled_rank % n_classes) / n_classes


def _dependent_edges(
    start_rank: Column, count: Column, n_values: Column, n_classes: int
) -> Column:
    """Return the indices of the bin edges that depend on the `count` sorted values starting at `start_rank`."""

    def depends_on_range(edge_no: Column) -> Column:
        return _quantile_position(n_values, edge_no, n_classes)[0].between(
            start_rank - 1, start_rank + count - 1
        )

    return F.filter(sequence(lit(0), lit(n_classes)), depends_on_range)


def _compute_weighted_quantiles(
    value_counts_df: DataFrame, group_cols: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value`, weighted by `count`."""
    start_rank = col("weight_before")
    count = col("count")
    n_values = col("n_values")
    rank, fraction = _quantile_position(n_values, col("edge_no"), n_classes)

    def get_value_at(target_rank: Column) -> Column:
        return F.max(
            when(target_rank.between(start_rank, start_rank + count - 1), col("value"))
        )

    lower = get_value_at(rank)
    upper = coalesce(get_value_at(rank + 1), get_value_at(rank))
    return (
        with_running_total(value_counts_df, group_cols, ["value"], count)
        .withColumnRenamed("group_weight", "n_values")
        .withColumn(
            "edge_no", explode(_dependent_edges(start_rank, count, n_values, n_classes))
        )
        .groupBy(*group_cols, "edge_no", "n_values")
        .agg((lower + (upper - lower) * fraction).alias("edge"))
        .select(*group_cols, "edge_no", "edge", "n_values")
    )


def _compress_values(values_df: DataFrame, n_classes: int, row_key: str) -> DataFrame:
    """Reduce the input to a much smaller set of weighted values with the same quantiles.

    A histogram identifies the cells that contain the target ranks. Only those cells keep their distinct
    values; every other cell collapses to a single value weighted by the cell's count.
    """
    value = col("value")
    binned_df = values_df.withColumn(
        "cell", floor(signum(value) * log1p(F.abs(value)) * _CELLS_PER_LOG_UNIT)
    )
    measure_window = Window.partitionBy("measure")
    start_rank = F.sum("count").over(measure_window.orderBy("cell")) - col("count")
    edge_indices = _dependent_edges(
        start_rank, col("count"), F.sum("count").over(measure_window), n_classes
    )
    histogram_df = materialize(
        binned_df.groupBy("measure", "cell")
        .agg(F.min(value).alias("value"), F.count("*").alias("count"))
        .withColumn("wanted", array_size(edge_indices) > 0)
    )
    target_cells_df = histogram_df.filter("wanted").select("measure", "cell")
    target_values_df = lookup_join(
        binned_df, target_cells_df, ["measure", "cell"], "left_semi", spread_by=row_key
    )
    collapsed_df = histogram_df.filter(~col("wanted")).select(
        "measure", "value", "count"
    )
    return materialize(
        target_values_df.groupBy("measure", "value").count().unionByName(collapsed_df)
    )


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], n_classes: int, row_key: str = "utt_id"
) -> DataFrame:
    """Compute exact equal-frequency bin edges for each column in two passes, without a full sort."""
    values_df = unpivot_measures(df, columns, [row_key])
    return _compute_weighted_quantiles(
        _compress_values(values_df, n_classes, row_key), ["measure"], n_classes
    )


def label_by_group_quantiles(
    df: DataFrame,
    value_col: str,
    label_col: str,
    labels: Sequence[str],
    group_col: str,
    row_key: str = "utt_id",
) -> DataFrame:
    """Label rows using equal-frequency bins per group, or equal-width bins if ties produce duplicate edges."""
    n_classes = len(labels)
    value_counts_df = (
        df.groupBy(group_col, present(value_col).alias("value"))
        .count()
        .filter(col("value").isNotNull())
    )
    edges = col("_cuts")
    has_distinct_edges = array_size(array_distinct(edges)) == n_classes + 1
    group_edges_df = (
        _compute_weighted_quantiles(value_counts_df, [group_col], n_classes)
        .groupBy(group_col)
        .agg(sort_array(collect_list("edge")).alias("_cuts"))
        .withColumn(
            "_cuts",
            when(has_distinct_edges, edges).otherwise(
                equal_width_edges(edges[0], edges[n_classes], n_classes)
            ),
        )
    )
    joined_df = lookup_join(df, group_edges_df, [group_col], spread_by=row_key)
    return joined_df.withColumn(
        label_col, label(present(value_col), edges, labels)
    ).drop("_cuts")


def approximate_quantile_edges(
    df: DataFrame, column: str, n_classes: int, rank_error: float = 2e-4
) -> list[float]:
    """Compute approximate equal-frequency bin edges in one pass. All edges are 0 if there are no values."""
    probabilities = [k / n_classes for k in range(n_classes + 1)]
    edges = df.agg(
        percentile_approx(present(column), probabilities, round(1 / rank_error))
    ).first()[0]
    return edges or [0.0] * len(probabilities)


def build_quantile_sketches(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Build a KLL quantile sketch of a few kilobytes for each group and column that has values."""
    agg_exprs = []
    for column in columns:
        value = present(column).cast("double")
        sketch = kll_sketch_agg_double(value, _SKETCH_SIZE)
        agg_exprs.append(
            struct(sketch.alias("sketch"), F.count(value).alias("n_values")).alias(
                column
            )
        )
    wide_df = df.groupBy(*group_cols).agg(*agg_exprs)
    long_df = wide_df.unpivot(
        list(group_cols), list(columns), "measure", "summary"
    ).select(*group_cols, "measure", "summary.*")
    return long_df.filter(col("n_values") > 0)


def quantiles_from_sketches(
    sketches_df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Merge stored sketches to estimate percentiles for coarser groups without scanning the source rows."""
    merged_df = sketches_df.groupBy(*group_cols, "measure").agg(
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        F.sum("n_values").alias("n_values"),
    )
    estimates = [
        struct(
            lit(percentile).alias("percent"),
            kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
                "estimate"
            ),
        )
        for percentile in percentiles
    ]
    return merged_df.select(
        *group_cols, "measure", inline(array(*estimates)), "n_values"
    )
