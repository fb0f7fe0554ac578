"""Tests for column expressions, using NumPy and the standard library as references."""

import os.path
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import evaluate_expression, make_sine_wave, make_wav_bytes
from tests.odd_tables import NAN, TEXTS
from vocalog import vocabulary
from vocalog.functions import bins, contours, paths, stretches, text, wav
from vocalog.measures import ROW_MEASURES, BinningScheme


def test_bin_labels_match_left_searchsorted(spark):
    edges = [0.0, 1.0, 2.0, 2.0, 5.0]
    values = [-9.0, 0.0, 1.0, 1.0000001, 2.0, 2.1, 5.0, 99.0, NAN]
    expected = ["abcd"[i] for i in np.clip(np.searchsorted(edges, values) - 1, 0, 3)]
    actual = evaluate_expression(
        spark,
        "x double",
        [(v,) for v in [*values, None]],
        bins.label(col("x"), edges, "abcd"),
    )
    assert actual == [*expected, None]


@pytest.mark.parametrize("edges", [[0, 1], [0, 2, 1]])
def test_label_rejects_wrong_edge_count_or_unsorted_edges(spark, edges):
    with pytest.raises(ValueError):
        bins.label(col("x"), edges, ["low", "high"])


def test_histogram_bins_match_numpy_at_bin_boundaries(spark):
    edges = np.linspace(0.1, 7.3, 101)
    values = np.concatenate(
        [edges, np.nextafter(edges[1:], 0), np.nextafter(edges[:-1], 9)]
    )
    actual = evaluate_expression(
        spark,
        "x double",
        zip(values),
        bins.histogram_bin(col("x"), lit(0.1), lit(7.3), 100),
    )
    assert (
        actual
        == np.minimum(np.searchsorted(edges, values, side="right") - 1, 99).tolist()
    )


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_preset_edge_counts_match_preset_labels(version):
    scheme = BinningScheme(
        labels=vocabulary.LABEL_PRESETS[version], edges=vocabulary.EDGE_PRESETS[version]
    )
    for measure in ROW_MEASURES[: 4 if version == "v1" else 6]:
        assert (
            len(scheme.edges[measure.edges_key]) == len(scheme.labels_of(measure)) + 1
        )


def test_binning_scheme_rejects_unknown_columns():
    with pytest.raises(ValueError, match="snr"):
        BinningScheme().with_tolerances(snr=3)


def test_whitespace_and_letter_handling_matches_python(spark):
    texts = [s for s in TEXTS if s is not None] + [
        "  a  b\x85",
        " " * 50_000 + "x" + " " * 50_000,
    ]
    rows = list(zip(texts))
    assert evaluate_expression(spark, "t string", rows, text.strip("t")) == [
        s.strip() for s in texts
    ]
    assert evaluate_expression(spark, "t string", rows, text.count_tokens("t")) == [
        len(s.split()) for s in texts
    ]
    words = [
        [
            "".join(chars)
            for is_alpha, chars in groupby(s.lower(), str.isalpha)
            if is_alpha
        ]
        for s in texts
    ]
    assert evaluate_expression(spark, "t string", rows, text.words("t")) == words


def test_normalize_integer_string(spark):
    ids = {
        "007": "7",
        "0": "0",
        "000": "0",
        "9" * 30: "9" * 30,
        "": None,
        "7\n": None,
        "-7": None,
        "٣": None,
    }
    assert evaluate_expression(
        spark, "t string", zip(ids), text.normalize_integer_string(col("t"))
    ) == list(ids.values())


def test_contains_keyword_ignores_matches_with_adjacent_letters(spark):
    texts = {
        "male": True,
        "female": False,
        "males": False,
        "female, male.": True,
        "1male_": True,
        "émale": False,
    }
    assert evaluate_expression(
        spark, "t string", zip(texts), text.contains_keyword(col("t"), lit("male"))
    ) == list(texts.values())


def test_preview_name_splits_extensions_like_splitext(spark):
    names = [
        "a.wav",
        "a.WaV",
        "a.b.mp3",
        "a",
        "a.",
        ".wav",
        "..wav",
        ".a.wav",
        "...",
        "a..b",
        "a\n.flac",
    ]
    expected = [
        stem + (ext if ext.lower() == ".wav" else ".wav")
        for stem, ext in map(os.path.splitext, names)
    ]
    rows = [(f"x.y/{name}",) for name in names] + [(None,), ("",)]
    assert (
        evaluate_expression(
            spark, "p string", rows, paths.preview_name(col("p"), lit(3))
        )
        == expected + ["audio_3.wav"] * 2
    )


def test_interpolate_unvoiced_matches_linear_interpolation(spark):
    rng = np.random.default_rng(1)
    cases = [(n, p) for n in (0, 1, 2, 9, 500) for p in (0, 0.2, 1)]
    tracks = [
        (rng.uniform(50, 400, n).astype("f4"), rng.random(n) < p) for n, p in cases
    ]
    rows = [(pitch.tolist(), (voiced * 0.5).tolist()) for pitch, voiced in tracks]
    interpolated = evaluate_expression(
        spark,
        "p array<float>, v array<float>",
        rows,
        contours.interpolate_unvoiced(col("p"), col("v")),
    )
    for actual, (pitch, voiced) in zip(interpolated, tracks, strict=True):
        expected = (
            np.interp(range(len(pitch)), np.flatnonzero(voiced), pitch[voiced])
            if voiced.any()
            else pitch
        )
        assert actual == pytest.approx(expected)


def test_merging_intervals_preserves_coverage(spark):
    rng = random.Random(2)
    cases = [
        [(start, start + rng.randrange(6)) for start in rng.choices(range(40), k=n)]
        for n in range(25)
    ]
    rows = [
        (sorted(start for start, _ in case), sorted(end for _, end in case))
        for case in cases
    ]
    merged = evaluate_expression(
        spark, "s array<int>, e array<int>", rows, stretches.merge(col("s"), col("e"))
    )
    for actual, case in zip(merged, cases, strict=True):
        assert [t for interval in actual for t in range(*interval)] == sorted(
            {t for interval in case for t in range(*interval)}
        )


def test_wav_round_trip_is_exact():
    content = make_wav_bytes([-32768, -1, 0, 1, 32767], 22050)
    assert wav.encode(wav.decode(content)) == content


def test_channels_are_averaged():
    assert wav.decode(
        make_wav_bytes([100, 300, -8, 0], channels=2)
    ).samples.tolist() == [200 / 32768, -4 / 32768]


def test_truncated_wav_is_unreadable():
    content = make_wav_bytes(make_sine_wave(100, 0.002), before_data=b"LIST\1\0\0\0x\0")
    assert wav.read_layout(content).n_frames == 32
    assert not any(wav.read_layout(content[:length]) for length in range(len(content)))
