"""Test quality rules against a Python reference, and the robust MCD fit against exhaustive subset search."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from vocalog.llm import quality, queries, robust
from vocalog.sources.tables import read_table

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        k + offset
        for k, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    texts = (
        [text for _, text, *_ in EDGE_CASE_ROWS]
        + ["a " * n for n in range(8)]
        + ["ab c d e f x a bc d e f"]
    )
    texts += [
        "".join(rng.choices(["a ", "b ", "# ", "\n", "a\r\n"], k=60))
        for _ in range(100)
    ]
    actual = collect_sorted(
        quality.compute_text_statistics(documents(spark, enumerate(texts))),
        "row_key.doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == [(doc_id, *counts_of(text)) for doc_id, text in enumerate(texts)]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    """With this many distinct n-grams, about ten pairs collide on the 32-bit hash used as the sort key."""
    text = " ".join(f"w{k}" for k in [*range(300_000), *range(7)])
    assert collect_sorted(
        quality.compute_text_statistics(documents(spark, [(0, text)])), "n_repeat_words"
    ) == [(14,)]


def test_outlier_detection_is_per_group_and_robust_to_duplicates(spark):
    def generate_pipe_delimited_text(seed):
        return generate_text(seed).replace(" ", " | ")

    rows = [(k, generate_text(k), "en", None) for k in range(30)] + [
        (k, generate_pipe_delimited_text(k), "en", "tables") for k in range(30, 60)
    ]
    outliers = [
        (60, generate_text(60).upper(), "en", None),
        (61, generate_text(61), "en", "tables"),
    ]
    outliers += [
        (k, generate_pipe_delimited_text(0), "en", None) for k in range(62, 300)
    ]
    repeated_phrase = "ba ce di fo gu"
    at_threshold = [
        (300, generate_text(1, 10)),
        (301, f"{repeated_phrase} {generate_text(2, 40)} {repeated_phrase}"),
    ]
    past_threshold = [
        (302, generate_text(1, 9)),
        (303, f"{repeated_phrase} {generate_text(2, 39)} {repeated_phrase}"),
    ]
    quality_df = quality.evaluate_quality(
        documents(spark, rows + outliers + at_threshold + past_threshold)
    )
    rejected = collect_sorted(quality_df.filter("NOT kept"), "doc_id", "base_failed")
    assert rejected == [(row[0], False) for row in outliers] + [
        (302, True),
        (303, True),
    ]


def test_distinct_texts_with_equal_statistics_are_counted_separately(spark):
    words = split_words(generate_text(0))
    permuted_texts = [
        " ".join(random.Random(k).sample(words, len(words))) for k in range(100)
    ]
    outliers = [generate_text(k).upper().replace(" ", " | ") for k in range(1, 9)]
    quality_df = quality.evaluate_quality(
        documents(spark, enumerate(permuted_texts + outliers))
    )
    assert collect_sorted(quality_df.filter("NOT kept"), "doc_id", "base_failed") == [
        (k, False) for k in range(100, 108)
    ]


def test_correlation_outlier_rejection_matches_reference_fit(spark):
    def generate_noisy_text(seed, uppercase_rate, digit_rate):
        rng = random.Random(seed)
        chars = [
            char.upper() if rng.random() < uppercase_rate else char
            for char in generate_text(seed, 1000)
        ]
        return "".join(
            "7" if char != " " and rng.random() < digit_rate else char for char in chars
        )

    rates = np.linspace(0.05, 0.4, 200)
    texts = [
        *(generate_noisy_text(k, rate, rate) for k, rate in enumerate(rates)),
        generate_noisy_text(200, 0.1, 0.38),
    ]
    n_words, n_chars, n_uppercase, n_non_alpha = (
        np.array([len(re.findall(pattern, text)) for text in texts])
        for pattern in (r"\S+", r"\S", "[A-Z]", "[7.]")
    )
    points = np.c_[
        np.log((n_chars + 1) / (n_words + 1)),
        np.arcsin(np.sqrt(np.c_[n_uppercase, n_non_alpha] / n_chars[:, None])),
    ]
    ridge = (
        np.mean(1 / n_chars) * np.array([1, 0.25, 0.25]) * 36 / len(texts) + 2.0**-20
    )
    consistency_factor = 0.75 / robust.chi_square_cdf(
        robust.chi_square_quantile(0.75, 6), 8
    )
    support = points
    for _ in range(30):
        centered = points - support.mean(axis=0)
        scatter = np.cov(support.T, bias=True) * consistency_factor + np.diag(ridge)
        distances = np.sqrt((centered @ np.linalg.inv(scatter) * centered).sum(axis=1))
        support = points[np.argsort(distances)[:151]]

    assert (
        (points[:-1].min(axis=0) < points[-1]) & (points[-1] < points[:-1].max(axis=0))
    ).all()
    quality_df = quality.evaluate_quality(documents(spark, enumerate(texts)))
    _, keep_flags, actual_distances = zip(
        *collect_sorted(quality_df, "doc_id", "kept", "distance")
    )
    assert (
        list(keep_flags)
        == (distances**2 <= 6 / 0.02).tolist()
        == [True] * 200 + [False]
    )
    assert actual_distances[-1] == pytest.approx(distances[-1], rel=0.15)


def fit_mcd_2d(points_df):
    return robust.McdEstimator(2).fit(
        points_df,
        points_df.selectExpr("`group`", "array(1e-4, 1e-4) AS ridge").distinct(),
    )


def test_weighted_fit_matches_fit_on_repeated_rows(spark):
    rng = np.random.default_rng(3)
    weighted_points = list(
        zip(
            (np.round(rng.normal(size=(20, 2)) * 1024) / 1024).tolist(),
            rng.integers(1, 30, 20).tolist(),
        )
    )
    rows = [(0, point, n) for point, n in weighted_points] + [
        (1, point, 1) for point, n in weighted_points for _ in range(n)
    ]
    points_df = create_df(spark, "`group` int, point array<double>, weight long", rows)
    weighted_fit, repeated_fit = fit_mcd_2d(points_df).collect()
    assert weighted_fit.centre == pytest.approx(repeated_fit.centre)
    assert weighted_fit.precision == pytest.approx(repeated_fit.precision)


def test_evaluates_every_edge_case_row(spark):
    quality_df = quality.evaluate_quality(documents(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, len(split_words(text)) >= 10) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(collect_sorted(quality_df, "doc_id", "kept")) == Counter(expected)


def test_mcd_finds_subset_with_minimum_covariance_determinant(spark, shuffle_joins):
    rng = np.random.default_rng(2)
    inliers = rng.normal(size=(12, 2)) @ [[2, 1], [0, 0.5]]
    points = np.round(np.r_[inliers, rng.normal([9, -9], 0.1, (4, 2))] * 1024) / 1024
    points_df = create_df(
        spark,
        "`group` int, point array<double>",
        [(0, list(point)) for point in points],
    )
    (fit,) = fit_mcd_2d(points_df).collect()
    best_subset = np.array(
        min(
            combinations(points, 12),
            key=lambda subset: np.linalg.det(np.cov(np.array(subset).T)),
        )
    )
    # Fraction of the variance contributed by the central 75% of a bivariate normal distribution.
    variance_fraction = 1 - (1 + np.log(4)) / 4
    scatter = np.cov(
        best_subset.T, bias=True
    ) * 0.75 / variance_fraction + 1e-4 * np.eye(2)
    assert fit.centre == pytest.approx(best_subset.mean(axis=0))
    assert fit.precision == pytest.approx(np.linalg.inv(scatter).ravel())
    assert fit.log_det == pytest.approx(np.log(np.linalg.det(scatter)))


@pytest.mark.parametrize(
    ("share", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.975, 5, 12.833), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles(share, degrees, tabled):
    assert robust.chi_square_quantile(share, degrees) == pytest.approx(tabled, abs=1e-3)


def test_filter_results_agree_with_quality_labels(spark, tables):
    labeled_df = queries.quality_verdicts(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted(labeled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
