"""Test iterative and approximate statistics against brute-force NumPy reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.comparison import close
from tests.helpers import create_df, collect_sorted
from vocalog import vocabulary
from vocalog.measures import NOISE, ROW_COLUMNS
from vocalog.operators import refinement
from vocalog.plans import tag
from vocalog.queries import statistics, tagging
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.tables import read_table


@pytest.fixture(params=["tables", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(folder):
    return pd.read_parquet(f"{folder}/utterances.parquet")


def assert_rows_close(result_df, expected):
    for actual_row, expected_row in zip(
        collect_sorted(result_df), sorted(expected), strict=True
    ):
        assert close(actual_row, expected_row), (actual_row, expected_row)


def test_iterative_sigma_clipping_matches_reference(spark, folder, rows):
    expected = []
    for corpus, group in rows.groupby("corpus"):
        for measure, tolerance in {
            "speaking_rate": 4,
            "snr": 3.5,
            "c50": 4,
            "utterance_pitch_std": 4,
        }.items():
            history = [group[measure].dropna().to_numpy()]
            while len(values := history[-1]):
                inliers = values[abs(values - values.mean()) < tolerance * values.std()]
                if len(inliers) in (0, len(values)):
                    stats = (
                        len(history) - 1,
                        len(history[0]),
                        len(values),
                        values.min(),
                        values.max(),
                        values.mean(),
                    )
                    expected.append((corpus, measure, *stats))
                    break
                history.append(inliers)
    assert_rows_close(tagging.sigma_clip_until_stable(spark, folder), expected)


def test_sigma_clipping_stops_before_removing_all_values(spark):
    values = (
        [("flat", 0.1)] * 3
        + [("single", 2.0)]
        + [("spiked", 5.0)] * 30
        + [("spiked", 900.0)]
    )
    df = create_df(
        spark,
        "utt_id long, corpus string, snr double",
        [(i, *row) for i, row in enumerate(values)],
    )
    clipped_df = refinement.iterative_sigma_clip(df, [NOISE], ["corpus"])
    assert collect_sorted(clipped_df, "corpus", "n_rounds", "n_kept") == [
        ("flat", 0, 3),
        ("single", 0, 1),
        ("spiked", 1, 30),
    ]


def test_clipped_values_stay_excluded_in_later_iterations(spark, shuffle_joins):
    values = [5.0, 6.0, 8.0, 9.0, 21.0, 25.0, 29.0, 29.0]
    df = create_df(
        spark,
        "utt_id long, corpus string, snr double",
        [(i, "a", value) for i, value in enumerate(values)],
    )
    clipped_df = refinement.iterative_sigma_clip(
        df, [replace(NOISE, tolerance=1.1)], ["corpus"]
    )
    assert collect_sorted(clipped_df, "n_rounds", "n_kept", "low", "high") == [
        (4, 2, 8.0, 9.0)
    ]


def test_kmeans_bin_edges_match_reference(spark, folder, rows):
    expected = []
    for measure, n_bins in {
        "c50": 5,
        "utterance_pitch_std": 5,
        "si_sdr": 6,
        "pesq": 6,
    }.items():
        values = rows.loc[rows.split.str.contains("train"), measure].dropna().to_numpy()
        centroids = values.min() + (np.arange(n_bins) + 0.5) * np.ptp(values) / n_bins
        for _ in range(20):
            cluster_ids = abs(values[:, None] - centroids).argmin(axis=1)
            centroids = np.array(
                [
                    (
                        values[cluster_ids == k].mean()
                        if k in cluster_ids
                        else centroids[k]
                    )
                    for k in range(n_bins)
                ]
            )
        upper_edges = [*(centroids[1:] + centroids[:-1]) / 2, values.max()]
        expected += [
            (measure, k, centroids[k], upper_edges[k], (cluster_ids == k).sum())
            for k in range(n_bins)
        ]
    assert_rows_close(tagging.fit_edges_by_centres(spark, folder), expected)


def test_fit_centroids_handles_constant_tied_and_all_null_columns(spark):
    rows = [(0.1, 0.0, None), (0.1, 2.0, None), (0.1, 4.0, None)]
    df = create_df(spark, "same double, tied double, none double", rows)
    fits = refinement.fit_centroids(df, {"same": 3, "tied": 2, "none": 2})
    assert {name: (fit.centres, fit.counts) for name, fit in fits.items()} == {
        "same": ((0.1, 0.1, 0.1), (3, 0, 0)),
        "tied": ((1.0, 4.0), (2, 1)),
    }


def reference_pitch_clusters(utterances):
    for speaker, pitch in (
        utterances[utterances.utterance_pitch_mean > 0]
        .groupby("speaker_id")
        .utterance_pitch_mean
    ):
        if len(pitch) < 10 or pitch.nunique() == 1:
            continue
        low = pitch.min()
        high = pitch.max()
        assignments = None
        while not (is_low := abs(pitch - low) <= abs(pitch - high)).equals(assignments):
            low = pitch[is_low].mean()
            high = pitch[~is_low].mean()
            assignments = is_low
        n_low = assignments.sum()
        n_high = (~assignments).sum()
        yield speaker, low, high, n_low, n_high, bool(
            high >= 1.5 * low and 5 * min(n_low, n_high) >= len(pitch)
        )


def test_mixed_voice_detection_matches_reference(spark, folder, rows):
    assert_rows_close(
        tagging.mixed_voice_speakers(spark, folder), reference_pitch_clusters(rows)
    )


def assert_near_quantile(values, estimate, quantile, relative_error):
    assert (values < estimate).sum() <= len(values) * (quantile + relative_error) + 1
    assert (values <= estimate).sum() >= len(values) * (quantile - relative_error) - 1


def test_approximate_rate_labels_match_saved_bin_edges(spark, folder, rows, output):
    labelled_df = tag.label_rate_approximately(
        read_table(spark, folder, "utterances"), output
    )
    inner_edges = get_latest_run(spark, output).read_json("edges.json")[
        "speaking_rate"
    ][1:-1]
    for k, edge in enumerate(inner_edges, 1):
        assert_near_quantile(rows.speaking_rate.dropna(), edge, k / 7, 0.001)
    expected = np.array(vocabulary.RATE_CLASSES, object)[
        np.searchsorted(inner_edges, rows.speaking_rate)
    ]
    expected[rows.speaking_rate.isna()] = None
    assert dict(collect_sorted(labelled_df, "utt_id", "label")) == dict(
        zip(rows.utt_id, expected)
    )


def test_quantiles_from_summaries(spark, folder, rows):
    estimates = collect_sorted(tagging.approx_corpus_quantiles(spark, folder))
    assert (
        len(estimates)
        == 5 * (rows.groupby("corpus")[list(ROW_COLUMNS)].count() > 0).sum().sum()
    )
    for corpus, measure, percentile, estimate, n_values in estimates:
        values = rows.loc[rows.corpus == corpus, measure].dropna()
        assert n_values == len(values) and values.min() <= estimate <= values.max()
        assert_near_quantile(values, estimate, percentile / 100, 0.02)


def test_only_new_shards_are_summarised(spark, odd, output):
    utterances_df = read_table(spark, odd, "utterances")
    tag.update_quantile_summaries(utterances_df.where("shard != 'big.parquet'"), output)
    estimates_df = tag.update_quantile_summaries(utterances_df, output)
    assert set(collect_sorted(get_latest_run(spark, output).read(), "shard")) == {
        ("big.parquet",)
    }
    assert collect_sorted(estimates_df) == collect_sorted(
        tagging.approx_corpus_quantiles(spark, odd)
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, folder, rows):
    profile = collect_sorted(statistics.approx_distinct_profile(spark, folder))
    assert len(profile) == 5 * rows.corpus.nunique()
    for corpus, column, n_null, n_non_null, n_distinct in profile:
        values = rows.loc[rows.corpus == corpus, column]
        assert (n_null, n_non_null) == (values.isna().sum(), values.count())
        assert n_distinct == pytest.approx(values.nunique(), rel=0.05)
