"""Linear models with built-in cross-validation, trained in a single aggregation.

Least squares and linear discriminant analysis only need Gram matrices. Spark aggregates these per fold
and class, so holding out a fold just means excluding its matrices. A single pass therefore yields an
out-of-fold model for every fold plus a model trained on all data, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    col,
    exp,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    transform,
    xxhash64,
)

from vocalog.functions.literals import nested_literal

N_FOLDS = 5
MAX_CLASSES = 2000
_RIDGE_PENALTY = 1e-6


def assign_fold(group_col: Column | str, seed: int = 0) -> Column:
    """Hash a group key (speaker, shard, clip or word) to a fold, so a group's rows are held out together."""
    return pmod(xxhash64(group_col, lit(seed)), lit(N_FOLDS)).cast("int")


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with one set of weights per fold.

    `weights[fold][class]` holds the intercept and one coefficient per feature, or None without training data.
    The entry after the last fold is trained on all data. A regression has a single class, None.
    """

    features: list[str]
    classes: list
    weights: list[list[list[float] | None]]
    fold_seed: int

    def scores(self, held_out_by: str | None = None) -> Column:
        """Return an array of per-class scores. To score training rows, pass their group column as `held_out_by`."""
        fold = assign_fold(held_out_by, self.fold_seed) if held_out_by else lit(N_FOLDS)

        def score(weights: Column) -> Column:
            return sum(
                (weights[i] * col(name) for i, name in enumerate(self.features, 1)),
                weights[0],
            )

        return transform(
            nested_literal(self.weights, "array<array<array<double>>>")[fold], score
        )

    def likeliest(self, scores: Column) -> Column:
        """Return the highest-scoring class as a string, or null if there was no training data."""
        position = array_position(scores, array_max(scores)).cast("int")
        return get(nested_literal(self.classes, "array<string>"), position - 1)


def softmax_probability(score: Column, scores: Column) -> Column:
    """Return the softmax probability of `score`, which is one element of `scores`."""
    max_score = array_max(scores)
    return exp(score - max_score) / aggregate(
        array_compact(scores), lit(0.0), lambda acc, x: acc + exp(x - max_score)
    )


def _compute_gram_matrices(
    df: DataFrame,
    columns: Sequence[str],
    label: Column,
    group_col: str,
    max_classes: int = 1,
) -> tuple[list, np.ndarray, int]:
    """Return the classes, the Gram matrices of (1, columns) per fold and class, and the fold seed."""
    terms = ["1D", *(f"`{name}`" for name in columns)]
    upper_indices = np.triu_indices(len(terms))
    sums = expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(*upper_indices))})"
    )
    group_hash = xxhash64(group_col)
    for seed in count():
        grouped = df.groupBy(
            assign_fold(group_col, seed).alias("fold"), label.alias("label")
        )
        fold_stats = grouped.agg(
            sums.alias("sums"),
            array(F.min(group_hash), F.max(group_hash)).alias("units"),
        )
        fold_stats = fold_stats.take(N_FOLDS * max_classes + 1)
        # With very few groups, all may hash to the same fold, leaving its model without training data.
        if (
            len({row.fold for row in fold_stats}) > 1
            or len({key for row in fold_stats for key in row.units}) < 2
        ):
            break
    classes = sorted({row.label for row in fold_stats})
    if len(classes) > max_classes:
        raise ValueError(
            f"More than {max_classes} classes; raise max_classes unless the column is free text"
        )
    gram_matrices = np.zeros((N_FOLDS, len(classes), len(terms), len(terms)))
    for row in fold_stats:
        gram = gram_matrices[row.fold, classes.index(row.label)]
        gram[upper_indices] = gram.T[upper_indices] = row.sums
    return classes, gram_matrices, seed


def _solve_per_fold(
    gram_matrices: np.ndarray, solve: Callable[[np.ndarray], list]
) -> list:
    train_splits = [np.delete(gram_matrices, fold, axis=0) for fold in range(N_FOLDS)]
    return [solve(split.sum(axis=0)) for split in (*train_splits, gram_matrices)]


def fit_regression(
    df: DataFrame, features: Sequence[str], target: str, group_col: str
) -> LinearModel:
    """Fit a least-squares regression on the rows with a non-null target."""

    def solve(class_grams: np.ndarray) -> list:
        gram = class_grams.sum(axis=0)
        if not gram[0, 0]:
            return [None]
        penalty = _RIDGE_PENALTY * gram[0, 0] * np.diag([0] + [1] * len(features))
        return [np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1]).tolist()]

    _, gram_matrices, seed = _compute_gram_matrices(
        df.filter(isnotnull(target)), [*features, target], lit(""), group_col
    )
    return LinearModel(
        list(features), [None], _solve_per_fold(gram_matrices, solve), seed
    )


def fit_classifier(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    group_col: str,
    balanced: bool = False,
    max_classes: int = MAX_CLASSES,
) -> LinearModel:
    """Fit a linear discriminant classifier on the rows with a non-null target; `balanced` uses uniform priors.

    The model stores weights for every class, so fitting fails if there are more than `max_classes`.
    """

    def solve(class_grams: np.ndarray) -> list:
        class_sizes = class_grams[:, 0, 0]
        means = class_grams[:, 0, 1:] / np.maximum(class_sizes, 1)[:, None]
        scatter = class_grams[:, 1:, 1:].sum(axis=0) - (means.T * class_sizes) @ means
        precision = np.linalg.inv(
            scatter / max(class_sizes.sum(), 1) + _RIDGE_PENALTY * np.eye(len(features))
        )
        weights = []
        for size, mean in zip(class_sizes, means):
            log_prior = 0 if balanced or not size else np.log(size / class_sizes.sum())
            coefficients = precision @ mean
            weights.append(
                [float(log_prior - coefficients @ mean / 2), *coefficients.tolist()]
                if size
                else None
            )
        return weights

    classes, gram_matrices, seed = _compute_gram_matrices(
        df.filter(isnotnull(target)), features, col(target), group_col, max_classes
    )
    return LinearModel(
        list(features), classes, _solve_per_fold(gram_matrices, solve), seed
    )
