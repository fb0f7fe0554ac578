"""Iterative statistics for measures where single-pass outlier removal and equal-width bins are a poor fit.

In one dimension, a cluster or a set of inliers is just an interval. The state of each algorithm is
therefore a few numbers per group, and each iteration is one aggregation over cached values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    first,
    get,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from vocalog.functions.literals import nested_literal
from vocalog.functions.numbers import deviation, present, is_within_tolerance
from vocalog.measures import Measure
from vocalog.operators.columns import unpivot_entries, union
from vocalog.operators.joins import SizedTable, lookup_join, estimate_row_bytes
from vocalog.session import materialize_and_sum


def _iterate_until_converged(
    values_df: DataFrame,
    state_df: DataFrame,
    by: Sequence[str],
    state_columns: Sequence[str],
    update_state: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `update_state` to the values of `active` groups until no group is active.

    `update_state` receives the values joined with their group's `state_columns` and returns the new state.
    """
    values_df, state_dfs = values_df.persist(), []
    try:
        while True:
            state_df, active_bytes = materialize_and_sum(
                state_df, when(col("active"), estimate_row_bytes(state_df))
            )
            state_dfs.append(state_df)
            if not active_bytes:
                return union(state_dfs).filter("NOT active").drop("active")
            active_state = SizedTable(
                state_df.filter("active").select(*by, *state_columns), active_bytes
            )
            state_df = update_state(
                lookup_join(values_df, active_state, by, "inner", spread_by="utt_id")
            )
    finally:
        values_df.unpersist()


def iterative_sigma_clip(
    df: DataFrame, measures: Sequence[Measure], by: Sequence[str]
) -> DataFrame:
    """Remove outliers iteratively, stopping before a pass that would remove no values or all of them."""
    entries = {
        m.column: {"tolerance": lit(float(m.tolerance)), "value": present(m.column)}
        for m in measures
    }
    values_df = unpivot_entries(df, [*by, "utt_id"], "measure", entries).filter(
        col("value").isNotNull()
    )
    keys, value = [*by, "measure"], col("value")
    agg_funcs = {
        "n_kept": F.count,
        "low": F.min,
        "high": F.max,
        "mean": avg,
        "std": deviation,
    }

    def is_inlier(column: str) -> Column:
        return is_within_tolerance(
            col(column), col("mean"), col("std"), col("tolerance")
        )

    has_outliers = ~(is_inlier("low") & is_inlier("high"))
    inlier_value = when(
        value.between(col("low"), col("high")) & is_inlier("value"), value
    )
    has_inliers = F.count(inlier_value) > 0
    state_aggs = [
        has_inliers.alias("active"),
        first("n_values").alias("n_values"),
        (first("n_rounds") + has_inliers.cast("int")).alias("n_rounds"),
        *(
            when(has_inliers, agg(inlier_value)).otherwise(first(name)).alias(name)
            for name, agg in agg_funcs.items()
        ),
    ]

    def update_state(joined_df: DataFrame) -> DataFrame:
        return (
            joined_df.groupBy(*keys, "tolerance")
            .agg(*state_aggs)
            .withColumn("active", col("active") & has_outliers)
        )

    initial_state_df = (
        values_df.groupBy(*keys, "tolerance")
        .agg(*(agg(value).alias(name) for name, agg in agg_funcs.items()))
        .withColumns(
            {"n_values": col("n_kept"), "n_rounds": lit(0), "active": has_outliers}
        )
    )
    final_state_df = _iterate_until_converged(
        values_df,
        initial_state_df,
        keys,
        ["n_values", "n_rounds", *agg_funcs],
        update_state,
    )
    return final_state_df.select(
        *keys, "n_rounds", "n_values", "n_kept", "low", "high", "mean"
    )


@dataclass(frozen=True)
class Centroids:
    """The bins of one measure, represented by their cluster centroids."""

    minimum: float
    maximum: float
    centres: tuple[float, ...]
    counts: tuple[int, ...] = ()

    @property
    def edges(self) -> list[float]:
        return [
            self.minimum,
            *((a + b) / 2 for a, b in pairwise(self.centres)),
            self.maximum,
        ]


def fit_centroids(
    df: DataFrame, n_bins: Mapping[str, int], max_iterations: int = 20
) -> dict[str, Centroids]:
    """Run one-dimensional k-means on several columns at once, initialized from equal-width bins."""
    columns, value = list(n_bins), col("value")
    exploded_df = df.select(
        posexplode(array(*map(present, columns))).alias("number", "value")
    )
    values_df = exploded_df.filter(value.isNotNull()).persist()
    try:
        fits = {}
        for column_index, low, high in (
            values_df.groupBy("number").agg(F.min(value), F.max(value)).collect()
        ):
            n = n_bins[columns[column_index]]
            fits[column_index] = Centroids(
                low, high, tuple(low + (k + 0.5) * (high - low) / n for k in range(n))
            )
        nearest = _nearest_centroid(value, col("centres"), max(n_bins.values()))
        for _ in range(max_iterations):
            previous_fits, fits = fits, _update_centroids(values_df, nearest, fits)
            if fits == previous_fits:
                break
        return {
            columns[column_index]: fits[column_index] for column_index in sorted(fits)
        }
    finally:
        values_df.unpersist()


def _nearest_centroid(value: Column, centroids: Column, max_centroids: int) -> Column:
    """Return the nearest of an array of distinct, ascending centroids. Ties go to the lower centroid."""

    def select_unless_next_is_closer(current: Column, next_centroid: Column) -> Column:
        return when(
            next_centroid.isNull()
            | (F.abs(value - current) <= F.abs(value - next_centroid)),
            current,
        )

    return coalesce(
        *(
            select_unless_next_is_closer(get(centroids, k), get(centroids, k + 1))
            for k in range(max_centroids)
        )
    )


def _update_centroids(
    values_df: DataFrame, nearest: Column, fits: Mapping[int, Centroids]
) -> dict[int, Centroids]:
    """Run one k-means iteration. Centroids are passed as data so that all iterations reuse the same compiled code."""
    distinct_centroids = [
        sorted(set(fits[i].centres)) if i in fits else []
        for i in range(max(fits, default=0) + 1)
    ]
    with_centroids_df = values_df.withColumn(
        "centres",
        nested_literal(distinct_centroids, "array<array<double>>")[col("number")],
    )
    clusters = (
        with_centroids_df.groupBy("number", nearest)
        .agg(avg("value"), F.count("value"))
        .collect()
    )
    cluster_stats = {
        (column_index, centroid): (mean, count)
        for column_index, centroid, mean, count in clusters
    }
    updated_fits = {}
    for column_index, fit in fits.items():
        # Among duplicate centroids, only the first is assigned the values.
        means, counts = zip(
            *(
                cluster_stats.pop((column_index, centroid), (centroid, 0))
                for centroid in fit.centres
            )
        )
        # Clamp means that rounding pushed out of range, so the centroids of a constant column stay equal.
        centroids = tuple(min(max(mean, fit.minimum), fit.maximum) for mean in means)
        updated_fits[column_index] = Centroids(
            fit.minimum, fit.maximum, centroids, counts
        )
    return updated_fits


def _fit_two_means(values_df: DataFrame, speakers_df: DataFrame) -> DataFrame:
    """Run k-means (k=2) per speaker. Values stay distributed; each iteration aggregates only unconverged speakers."""
    value = col("value")
    is_low = F.abs(value - col("low_pitch")) <= F.abs(value - col("high_pitch"))
    low = when(is_low, value)
    high = when(~is_low, value)
    state_aggs = [
        least(avg(low), F.max(low)).alias("low_pitch"),
        greatest(avg(high), F.min(high)).alias("high_pitch"),
        F.count(low).alias("n_low"),
        F.count(high).alias("n_high"),
        (F.count(low) != F.max("n_low")).alias("active"),
    ]
    initial_state_df = speakers_df.selectExpr(
        "speaker_id",
        "lowest AS low_pitch",
        "highest AS high_pitch",
        "0L AS n_low",
        "0L AS n_high",
        "true AS active",
    )
    state_columns = ["low_pitch", "high_pitch", "n_low"]
    return _iterate_until_converged(
        values_df,
        initial_state_df,
        ["speaker_id"],
        state_columns,
        lambda df: df.groupBy("speaker_id").agg(*state_aggs),
    )


def split_voices(
    df: DataFrame, min_values: int = 10, min_ratio: float = 1.5
) -> DataFrame:
    """Split each speaker's pitch values into a low and a high cluster.

    A speaker is `mixed` if the centroid ratio is at least `min_ratio` and each cluster has at least 20% of the values.
    """
    pitch = present("utterance_pitch_mean")
    values_df = df.filter(col("speaker_id").isNotNull() & (pitch > 0))
    values_df = values_df.select("speaker_id", "utt_id", pitch.alias("value"))
    speakers_df = (
        values_df.groupBy("speaker_id")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .filter((col("n") >= min_values) & (col("lowest") < col("highest")))
    )
    clusters_df = _fit_two_means(values_df, speakers_df)
    n_low, n_high = col("n_low"), col("n_high")
    is_separated = col("high_pitch") >= col("low_pitch") * min_ratio
    return clusters_df.withColumn(
        "mixed", is_separated & (least(n_low, n_high) * 5 >= n_low + n_high)
    )
