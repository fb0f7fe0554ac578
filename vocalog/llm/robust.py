"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit centre and scatter on the points nearest to the previous
fit, which lowers the determinant. Each step is one pre-aggregated pass over all points, regardless of group size.
"""

import logging
import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations_with_replacement, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    percentile,
    struct,
    transform,
    when,
)

from vocalog.operators.joins import SizedTable, lookup_join, measured
from vocalog.session import materialize

logger = logging.getLogger(__name__)

# Squared distances are binned into log-scale buckets (shells) about 3% wide. Points in a bucket are treated as tied.
_SHELLS_PER_LOG_UNIT = 32
_LOG_DET_TOLERANCE = 1e-3


def chi_square_cdf(x: float, dof: int) -> float:
    half_x, shape = x / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(int(x) + 50)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class McdEstimator:
    """MCD estimator for DataFrames with `group`, `point` (an array of `size` doubles) and optional frequency `weight`.

    `support` is the fraction of a group that the fit must cover. Fits that do not converge in `max_steps` are logged.
    """

    size: int
    support: float = 0.75
    max_steps: int = 30

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or self.max_steps < 1:
            raise ValueError(
                "The support must be at least 0.5 and under 1, and max_steps at least 1"
            )

    @cached_property
    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of `point` from `centre` under `precision`."""
        n_dims = self.size
        deltas = [col("point")[i] - col("centre")[i] for i in range(n_dims)]
        terms = (
            deltas[i] * deltas[j] * col("precision")[i * n_dims + j] * (1 + (i < j))
            for i, j in self._pairs
        )
        return greatest(reduce(add, terms), lit(0.0))

    def fit(self, points: DataFrame, ridges: DataFrame) -> DataFrame:
        """Return one row per `group` with `centre`, `precision` (the inverse scatter matrix, row-major) and `log_det`.

        For each `group`, `ridges` holds a positive `ridge` term per coordinate, which is added to its variance.
        Two initialisations are tried, all points and a sphere around the medians; the lower-determinant fit is kept.
        Coordinates should be rounded, since computing an exact median keeps a count for every distinct value.
        """
        points = (
            points
            if "weight" in points.columns
            else points.withColumn("weight", lit(1))
        )
        points_by_start = points.withColumn("start", explode(lit(["all", "medians"])))
        fits = measured(self._starts(points, ridges))
        for _ in range(self.max_steps):
            fits = measured(self._concentrate(points_by_start, fits))
            unconverged = fits.rows.filter(
                col("last_log_det") - col("log_det") > _LOG_DET_TOLERANCE
            )
            if unconverged.isEmpty():
                break
        else:
            logger.warning(
                "%d fits have not settled after %d steps",
                unconverged.count(),
                self.max_steps,
            )
        best_fit = min_by(
            struct("centre", "precision", "log_det"),
            struct(F.round("log_det", 9), "start"),
        )
        return (
            fits.rows.groupBy("group")
            .agg(best_fit.alias("best"))
            .select("group", "best.*")
        )

    def _starts(self, points: DataFrame, ridges: DataFrame) -> DataFrame:
        n_dims = self.size
        means = [
            (total / F.sum("weight")).alias(name)
            for name, total in self._moments.items()
        ]
        medians = array(
            *(percentile(col("point")[i], 0.5, col("weight")) for i in range(n_dims))
        )
        group_stats = materialize(
            points.groupBy("group")
            .agg(*means, medians.alias("medians"))
            .join(ridges, "group")
        )
        diagonal_precision = array(
            *(
                int(i == j) / col("ridge")[i]
                for i, j in product(range(n_dims), repeat=2)
            )
        )
        return (
            group_stats.select("group", "ridge", *self._estimate)
            .select(
                "group",
                "ridge",
                "centre",
                "inverse.precision",
                lit("all").alias("start"),
            )
            .union(
                group_stats.select(
                    "group", "ridge", "medians", diagonal_precision, lit("medians")
                )
            )
            .withColumn("log_det", lit(math.inf))
        )

    def _concentrate(self, points_by_start: DataFrame, fits: SizedTable) -> DataFrame:
        """Refit on the nearest points, aggregated by distance bucket. The boundary bucket gets a fractional weight."""
        fit_keys = ["group", "start", "ridge", "last_log_det"]
        distance_bucket = floor(
            log(self.squared_distance + 1e-3) * _SHELLS_PER_LOG_UNIT
        ).alias("shell")
        bucket_stats = (
            lookup_join(
                points_by_start, fits, ["group", "start"], "inner", spread_by="point"
            )
            .withColumn("last_log_det", col("log_det"))
            .groupBy(*fit_keys, distance_bucket)
            .agg(
                F.sum("weight").alias("n"),
                *(total.alias(name) for name, total in self._moments.items()),
            )
        )
        n_total = F.sum("n").over(Window.partitionBy(*fit_keys))
        n_preceding = F.sum("n").over(
            Window.partitionBy(*fit_keys).orderBy("shell")
        ) - col("n")
        n_support = greatest(
            ceil(n_total * self.support), floor((n_total + self.size + 1) / 2)
        )
        fraction = col("part")
        return (
            bucket_stats.withColumn(
                "part", least((n_support - n_preceding) / col("n"), lit(1.0))
            )
            .filter(fraction > 0)
            .groupBy(*fit_keys)
            .agg(
                *(
                    (F.sum(fraction * col(name)) / F.sum(fraction * col("n"))).alias(
                        name
                    )
                    for name in self._moments
                )
            )
            .select(*fit_keys, *self._estimate)
            .select(*fit_keys, "centre", "inverse.*")
        )

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.size), 2))

    @cached_property
    def _moments(self) -> dict[str, Column]:
        """The weighted sums of the coordinates and of their pairwise products."""
        point = col("point")
        first_order = {f"m_{i}": point[i] for i in range(self.size)}
        second_order = {f"m_{i}_{j}": point[i] * point[j] for i, j in self._pairs}
        return {
            name: F.sum(col("weight") * value)
            for name, value in (first_order | second_order).items()
        }

    @cached_property
    def _estimate(self) -> tuple[Column, Column]:
        """`centre` and `inverse` from the mean moments, with a Gaussian consistency correction for trimming."""
        n_dims = self.size
        correction = self.support / chi_square_cdf(
            chi_square_quantile(self.support, n_dims), n_dims + 2
        )
        means = [col(f"m_{i}") for i in range(n_dims)]
        covariances = {
            (i, j): (col(f"m_{i}_{j}") - means[i] * means[j]) * correction
            + (col("ridge")[i] if i == j else 0)
            for i, j in self._pairs
        }
        scatter = array(
            *(
                covariances[min(pair), max(pair)]
                for pair in product(range(n_dims), repeat=2)
            )
        )
        return array(*means).alias("centre"), _invert_matrix(scatter, n_dims).alias(
            "inverse"
        )


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination, returning `precision` and `log_det`."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * n_dims + k]

        def update_entry(value: Column, flat_idx: Column) -> Column:
            i = floor(flat_idx / n_dims)
            j = flat_idx % n_dims
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - entries[i * n_dims + k] * entries[k * n_dims + j] / pivot
                )
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(lit(list(range(n_dims))), initial_state, eliminate)
