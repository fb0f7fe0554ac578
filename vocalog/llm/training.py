"""Fit model weights on a bounded sample by training one shard per task and averaging the results."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

N_SHARDS = 4


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample about `size` rows by hashing their values (all if there are fewer), then deduplicate."""
    return df.filter(
        pmod(xxhash64(*df.columns), lit(max(df.count(), 1))) < size
    ).distinct()


def fit_in_shards(
    examples: DataFrame,
    initial_weights: np.ndarray,
    fit: Callable[[list[dict]], np.ndarray],
) -> np.ndarray:
    """Run `fit` on each shard and average the results, weighted by shard size (Mann et al., 2009).

    Return `initial_weights` if there are no examples.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = fit(shard.sort_by("order")["example"].to_pylist())
        return pa.table(
            {"weights": [weights.astype(np.float64).tobytes()], "size": [len(shard)]}
        )

    keyed = examples.select(
        xxhash64(lit("order"), "*").alias("order"), struct("*").alias("example")
    )
    shards = keyed.withColumn(
        "shard", pmod("order", lit(N_SHARDS)).cast("int")
    ).repartitionById(N_SHARDS, "shard")
    shard_results = sorted(
        shards.groupBy("shard")
        .applyInArrow(fit_shard, "weights binary, size long")
        .collect()
    )
    if not shard_results:
        return initial_weights
    weights, sizes = zip(*shard_results)
    return np.average(
        [np.frombuffer(buffer) for buffer in weights], axis=0, weights=sizes
    ).reshape(initial_weights.shape)


def run_adagrad[Batch](
    initial_weights: np.ndarray,
    batches: Sequence[Batch],
    gradient_fn: Callable[[np.ndarray, Batch], np.ndarray],
    epochs: int,
    rate: float,
    pull: float,
) -> np.ndarray:
    """Minimize a loss with AdaGrad, using a Gaussian prior (L2 penalty) of strength `pull` around `initial_weights`."""
    weights = initial_weights.copy()
    squared_grad_sum = np.full_like(initial_weights, 1e-6)
    for _ in range(epochs):
        for batch in batches:
            grad = gradient_fn(weights, batch) + pull * (weights - initial_weights)
            squared_grad_sum += grad * grad
            weights -= rate * grad / np.sqrt(squared_grad_sum)
    return weights
