"""PCA whitening of embeddings using shifted CholeskyQR (Fukaya et al., 2020).

When variances differ widely across directions, the covariance matrix loses the small ones to rounding, so the centred
matrix A is QR-factorized instead. Each pass solves the rows against the triangular factors found so far, sums the Gram
matrix of the result over all tasks, and takes its Cholesky factor, after a small shift if it is nearly singular. The
product of the factors is R, and its singular vectors are the components. Only aggregates are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, size

from vocalog.llm.vectors import vectors_to_matrix, matrix_to_vectors, is_finite
from vocalog.session import stage
from vocalog.sources import filesystem

_EPSILON = np.finfo(float).eps
# Each shifted pass gains about six digits, so three passes recover everything double precision can resolve.
_MAX_PASSES = 4


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `n_rows` vectors with per-dimension `sums`.

    The rows of `components` are unit vectors, sorted by descending `variances`.
    """

    n_rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.sums / max(self.n_rows, 1)) @ (
            self.components.T / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model losslessly to a new JSON file, so that later embeddings get the same coordinates."""
        filesystem.write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        saved = filesystem.read_json(spark, path)
        sums = np.array(saved["sums"], float)
        variances = np.array(saved["variances"], float)
        components = np.array(saved["components"], float).reshape(
            len(variances), len(sums)
        )
        return cls(
            saved["n_rows"], sums, components, variances, saved["total_variance"]
        )


def distinct_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Deduplicate the finite vectors so repeated texts do not bias the fit, and stage them for reuse across passes."""
    return stage(rows.filter(is_finite(col(column))).select(column).distinct())


def fit_whitening(
    rows: DataFrame, column: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit the leading principal components of the vectors, using the population covariance (divisor n).

    Vectors are ignored if they are null, have a null or non-finite element, or do not have the most common length (ties
    go to the longer length). Duplicate rows are all counted. Zero-variance directions cannot be whitened and are
    dropped, so fewer than two distinct vectors yield no components. Each component's sign is chosen so that its
    largest-magnitude element is positive. Components with equal variance form an arbitrary orthonormal basis of their
    subspace.
    """
    vectors = rows.select(col(column).alias("vector")).filter(is_finite(col("vector")))
    width_counts = vectors.groupBy(size("vector").alias("width")).count()
    width, n_rows = width_counts.orderBy(desc("count"), desc("width")).first() or (0, 0)
    if not width:
        return Whitening(n_rows, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sum_batches = partial(
        _sum_over_batches, vectors.filter(size("vector") == width), width
    )
    sums = sum_batches(lambda matrix: matrix.sum(axis=0))
    factors = []

    def compute_gram(matrix: np.ndarray) -> np.ndarray:
        basis = reduce(_solve_triangular, factors, matrix - sums / n_rows)
        return basis.T @ basis

    for _ in range(_MAX_PASSES):
        gram = sum_batches(compute_gram).reshape(width, width)
        if not gram.any():
            return Whitening(n_rows, sums, np.zeros((0, width)), np.zeros(0), 0.0)
        factors.append(_shifted_cholesky(gram, n_rows))
        if np.linalg.norm(gram - np.eye(width), 2) < 0.5:
            break
    _, singular_values, components = np.linalg.svd(
        reduce(lambda product, factor: factor @ product, factors)
    )
    # Rounding error from centring scales with the magnitude of the values, not their spread.
    tolerance = (
        width
        * _EPSILON
        * max(singular_values[0], np.linalg.norm(sums) / np.sqrt(n_rows))
    )
    selected = np.flatnonzero(singular_values > tolerance)[:n_components]
    signs = np.sign(components[selected, abs(components[selected]).argmax(axis=1)])
    variances = singular_values**2 / n_rows
    return Whitening(
        n_rows,
        sums,
        components[selected] * signs[:, None],
        variances[selected],
        float(variances.sum()),
    )


def whiten(
    rows: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add the whitened vectors as `output_column`, replacing any existing column of that name, without a shuffle.

    Rows whose vector would be ignored during fitting are dropped. Duplicates are kept; empty input gives empty output.
    """

    @arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            model.apply(vectors_to_matrix(vectors, len(model.sums)))
        )

    return rows.filter(_is_valid_vector(col(column), model)).withColumn(
        output_column, whiten_vectors(column)
    )


def compute_whitening_error(
    rows: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, using one extra pass."""
    n_components = len(model.variances)

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), model.apply(matrix)])
        return augmented.T @ augmented

    vectors = rows.filter(_is_valid_vector(col(column), model)).select(
        col(column).alias("vector")
    )
    sums = _sum_over_batches(vectors, len(model.sums), compute_moments)
    if not n_components or not len(sums):
        return float(n_components > 0)
    means = sums.reshape(n_components + 1, n_components + 1) / sums[0]
    return float(
        abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(n_components)
        ).max()
    )


def _is_valid_vector(vector: Column, model: Whitening) -> Column:
    return is_finite(vector) & (size(vector) == len(model.sums))


def _sum_over_batches(
    vectors: DataFrame, width: int, summand: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of `summand` over all batches. Spark adds the per-partition sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            summand(vectors_to_matrix(batch["vector"], width).astype(float))
            for batch in batches
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy()


def _shifted_cholesky(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the upper Cholesky factor of `gram`, shifting its diagonal if rounding could have made it indefinite."""
    eigenvalues = np.linalg.eigvalsh(gram)
    shift = (
        11 * len(gram) * (np.sqrt(n_rows) + len(gram) + 1) * _EPSILON * eigenvalues[-1]
    )
    return np.linalg.cholesky(
        gram + np.eye(len(gram)) * (shift if eigenvalues[0] < shift else 0), upper=True
    )


def _solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve X @ factor = rows for an upper triangular factor, using recursive block substitution."""
    half = len(factor) // 2
    if not half:
        return rows / factor
    left = _solve_triangular(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )
