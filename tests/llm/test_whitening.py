import math

import numpy as np
import pytest

from tests.helpers import create_df, records, collect_sorted
from vocalog.llm.whitening import (
    Whitening,
    distinct_vectors,
    fit_whitening,
    compute_whitening_error,
    whiten,
)

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    df = create_df(spark, SCHEMA, enumerate(vectors)).repartition(3)
    return df.selectExpr(
        "*", *(f"'own' AS {name}" for name in ("vector", "width", "count", "whitened"))
    )


def make_anisotropic_embeddings(n_rows, std_devs, seed=0):
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(len(std_devs), len(std_devs))))
    return (rng.normal(size=(n_rows, len(std_devs))) * std_devs) @ rotation


def reference_pca(matrix):
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / len(matrix), components


def test_sample_embeddings_match_reference_pca(spark, tables):
    matrix = np.array([row["embedding"] for row in records(tables, "embeddings")])
    df = table(spark, matrix.tolist())
    model = fit_whitening(df, n_components=16)
    variances, components = reference_pca(matrix)
    assert model.explained == pytest.approx(variances[:16] / variances.sum(), rel=1e-12)
    expected = (
        (matrix - matrix.mean(axis=0)) @ components[:16].T / np.sqrt(variances[:16])
    )
    signs = np.sign((model.components * components[:16]).sum(axis=1))
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted(whiten(df, model), "vec_id", "whitened")
        ]
    )
    assert actual == pytest.approx(expected * signs, abs=1e-9)
    assert compute_whitening_error(df, model) < 1e-12


def test_recovers_small_variances_when_covariance_is_ill_conditioned(spark):
    matrix = make_anisotropic_embeddings(500, 10.0 ** -np.arange(0, 12, 2))
    variances, _ = reference_pca(matrix)
    assert (
        abs(np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] / variances[-1] - 1) > 1
    )
    df = table(spark, matrix.tolist())
    model = fit_whitening(df)
    assert model.variances / variances == pytest.approx(np.ones(6), rel=1e-5)
    assert compute_whitening_error(df, model) < 1e-4


def test_fit_is_numerically_stable_with_large_mean(spark):
    matrix = np.floor(make_anisotropic_embeddings(300, [30, 8, 2]))
    model = fit_whitening(table(spark, (matrix + 1e9).tolist()))
    assert model.variances == pytest.approx(reference_pca(matrix)[0], rel=1e-10)


def test_drops_zero_variance_components(spark):
    independent_columns = np.floor(make_anisotropic_embeddings(50, [30, 10]))
    matrix = (
        np.column_stack(
            [independent_columns, np.full(50, 7.0), independent_columns.sum(axis=1)]
        )
        + 1e6
    )
    df = table(spark, matrix.tolist())
    model = fit_whitening(df)
    assert model.variances == pytest.approx(reference_pca(matrix)[0][:2], rel=1e-9)
    assert compute_whitening_error(df, model) < 1e-9
    assert (
        len(
            fit_whitening(
                table(spark, make_anisotropic_embeddings(4, np.ones(10)).tolist())
            ).variances
        )
        == 3
    )


def test_drops_invalid_vectors_and_counts_duplicates_once(spark):
    valid_vectors = make_anisotropic_embeddings(30, [3, 1]).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    df = table(spark, valid_vectors + invalid_vectors + [valid_vectors[0]] * 20)
    model = fit_whitening(distinct_vectors(df))
    assert model.n_rows == 30
    assert model.variances == pytest.approx(reference_pca(np.array(valid_vectors))[0])
    whitened = dict(collect_sorted(whiten(df, model), "vec_id", "whitened"))
    assert sorted(whitened) == [*range(30), *range(38, 58)]
    assert whitened[57] == pytest.approx(whitened[0])


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0]], [[0.1, 0.7]] * 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    df = table(spark, vectors)
    model = fit_whitening(df)
    assert collect_sorted(whiten(df, model), "whitened") == [([],)] * len(vectors)
    assert compute_whitening_error(df, model) == 0


@pytest.mark.parametrize("spreads", [[30, 1e-6, 2], [0, 0, 0]])
def test_reloaded_model_transforms_new_vectors_identically(spark, output, spreads):
    model = fit_whitening(
        table(spark, make_anisotropic_embeddings(20, spreads).tolist())
    )
    model.save(spark, output)
    new_df = table(spark, make_anisotropic_embeddings(5, [1, 1, 1], seed=1).tolist())
    assert collect_sorted(
        whiten(new_df, Whitening.load(spark, output))
    ) == collect_sorted(whiten(new_df, model))
