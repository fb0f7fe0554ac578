"""Query tests on small synthetic datasets with hand-computed expected results.

In the v2 test config, every metric has bin edges 0, 10, ..., 60 and labels a to f. The v1 config has bin edges
0, 25, 60 and labels low and high.
"""

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import close
from tests.helpers import collect_sorted
from vocalog import vocabulary
from vocalog.queries import annotation, cleaning, describing, statistics, tagging

FRAME_SECONDS = 270 / 16000
SETTINGS = {
    "labels_v1.json": json.dumps(dict.fromkeys(vocabulary.LABELS_V2, ["low", "high"])),
    "edges_v1.json": json.dumps(dict.fromkeys(vocabulary.EDGES_V2, [0, 25, 60])),
    "labels_v2.json": json.dumps(dict.fromkeys(vocabulary.LABELS_V2, list("abcdef"))),
    "edges_v2.json": json.dumps(
        dict.fromkeys(vocabulary.EDGES_V2, list(range(0, 61, 10)))
    ),
    "speaker_names.json": '{"1": "Ada", "2": ""}',
    "prompt_new.txt": "[noise]",
    "prompt_new_accent.txt": "[accent] [noise]",
    "prompt_new_named.txt": "[speaker_name] [noise]",
}


@pytest.fixture
def given(tmp_path, tables):
    """Return a function that writes test tables. Omitted columns are null, or get a row index or default if required."""

    def write_tables(**table_data):
        table_data["config_files"] = {
            "file_name": list(SETTINGS),
            "content": list(SETTINGS.values()),
        }
        for name, columns in table_data.items():
            n_rows = len(next(iter(columns.values())))
            defaults = {
                "utt_id": range(n_rows),
                "row_no": range(n_rows),
                "corpus": "c" * n_rows,
                "shard": "s" * n_rows,
            }
            all_columns = defaults | {"split": ["train"] * n_rows} | columns
            rows = [
                dict(zip(all_columns, values, strict=True))
                for values in zip(*all_columns.values(), strict=True)
            ]
            schema = pa.schema(
                field.with_nullable(True)
                for field in pq.read_schema(f"{tables}/{name}.parquet")
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def assert_rows_close(df, expected, *columns):
    actual = collect_sorted(df, *columns)
    assert close(actual, expected), actual


def test_annotate_clips_handles_overlapping_segments_zeroed_frames_and_no_speech(
    spark, given
):
    """Clip 1 has speech in frames 1-3 and 2-4. Frame 2 is zeroed in both tracks, but frame 3 in only one."""
    tables_dir = given(
        clips={"clip_id": [1, 2, 3], "transcription": ["Ab x!", "ab", None]},
        clip_tracks={
            "clip_id": [1, 1, 2],
            "pitch": [[999, 100, 999, 999, 160]] * 2 + [[70]],
            "periodicity": [[0, 0.066, 0.064, 0, 1]] * 2 + [[0]],
            "snr": [[99, 10, 0, 0, 50, 99]] * 2 + [[5, 5]],
            "c50": [[99, 3, 0, 6, 9, 99]] * 2 + [[5, 5]],
        },
        voice_segments={
            "clip_id": [1, 1, 1, 2],
            "seg_no": [0, 1, 1, 0],
            "seg_start": [
                1.9 * FRAME_SECONDS,
                2.1 * FRAME_SECONDS,
                2.1 * FRAME_SECONDS,
                FRAME_SECONDS,
            ],
            "seg_end": [
                4.1 * FRAME_SECONDS,
                5.9 * FRAME_SECONDS,
                5.9 * FRAME_SECONDS,
                FRAME_SECONDS,
            ],
        },
        lexicon={"word": ["ab", "ab"], "variant_no": [3, 2], "phonemes": ["no", "æːb"]},
    )
    # The pitch contour of clip 1 is 100, 100, 120, 140, 160, with squared deviations of 576, 576, 16, 256 and 1296.
    expected = [
        (
            1,
            124.0,
            math.sqrt(2720 / 4),
            20.0,
            6.0,
            6 * FRAME_SECONDS,
            "æːb x!",
            1 / FRAME_SECONDS,
        ),
        (2, 70.0, None, None, None, 0.0, "æːb", 300.0),
        (3, None, None, None, None, 0.0, "", 0.0),
    ]
    assert_rows_close(
        annotation.annotate_clips(spark, tables_dir),
        expected,
        "clip_id",
        *annotation.MEASURE_COLUMNS[:7],
    )


def test_corpus_summary(spark, given):
    utterances = {
        "split": ["train", "train", "train", "dev"],
        "shard": ["x", "x", "y", "z"],
        "sample_id": ["a", "a", "b", None],
        "speaker_id": ["1", "01", None, None],
        "gender": ["male", "female", "Male", None],
        "text": [" one two ", "three", None, ""],
        "speech_duration": [1800, 900, 900, math.nan],
    }
    expected = [
        ("c", "dev", 1, 1, 0, 0, 0, 0, 0, 0),
        ("c", "train", 3, 2, 2, 2, 3, 1, 0.5, 0.25),
    ]
    assert_rows_close(
        statistics.corpus_summary(spark, given(utterances=utterances)), expected
    )


def test_speaker_profiles_use_most_frequent_label_and_break_ties_by_lower_bin(
    spark, given
):
    utterances = {
        "speaker_id": ["1", "1", "1", "2", None],
        "gender": ["male", "Male", None, None, "male"],
        "speech_duration": [3600, 1800, None, None, 5],
        "speaking_rate": [5, 45, 50, 10, 5],
        "c50": [35, 15, math.nan, None, 5],
    }
    expected = [
        ("1", "Ada", 3, 1.5, 2, "e", "b", None, None),
        ("2", None, 1, 0, 0, "a", None, None, None),
    ]
    assert_rows_close(
        statistics.speaker_profiles(spark, given(utterances=utterances)), expected
    )


@pytest.fixture
def noise_values(given):
    return given(utterances={"snr": [-1, 0, 10, 25, 26, 60, 61, math.nan, None]})


def test_label_migration(spark, noise_values):
    expected = [
        ("high", "c", 1, 0.25),
        ("high", "f", 3, 0.75),
        ("low", "a", 3, 0.75),
        ("low", "c", 1, 0.25),
    ]
    assert_rows_close(
        statistics.label_migration(spark, noise_values),
        [("snr", *row) for row in expected],
    )


def test_label_counts(spark, noise_values):
    expected = [
        ("noise", "a", 3, 1, 4),
        ("noise", "c", 2, 3, 4),
        ("noise", "f", 3, 2, 4),
    ]
    assert_rows_close(statistics.label_value_counts(spark, noise_values), expected)


def test_bin_edge_coverage(spark, noise_values):
    coverage_df = statistics.saved_edge_coverage(spark, noise_values).filter(
        "measure IN ('c50', 'snr')"
    )
    assert_rows_close(
        coverage_df, [("c", "c50", 0, 0, 0, 0, None), ("c", "snr", 7, 1, 1, 3, 3 / 7)]
    )


def test_cleaning_losses_count_each_dropped_row_under_first_matching_reason(
    spark, given
):
    tables_dir = given(
        utterances={
            "speaker_id": ["01734", "1", "1", "1", "1", "1735"],
            "sample_id": ["bad", "bad", "ok", "ok", "other", "BAD"],
            "snr": [None, None, math.nan, 1, 1, 1],
            "c50": [1] * 6,
            "file_name": ["lost.wav"] * 4 + ["deep/here.wav", None],
            "speech_duration": [3600, 7200, None, 900, 1800, 1800],
        },
        text_lines={
            "path": ["lists/bad_samples.txt"] * 2 + ["lists/x.txt"],
            "line": [" a/bad.1.wav ", "bad", "other"],
        },
        wav_listing={"path": ["audio_outputs/here.wav"] * 2},
    )
    expected = [
        ("audio_lost", 1, 0.25),
        ("bad_sample", 1, 2),
        ("excluded_speaker", 1, 1),
        ("incomplete", 1, 0),
    ]
    assert_rows_close(
        cleaning.cleaning_losses(spark, tables_dir),
        [*expected, ("kept", 2, 1)],
        "outcome",
        "n_rows",
        "hours",
    )


def test_generation_chunks_group_by_position_and_count_distinct_answered_rows(
    spark, given
):
    tables_dir = given(
        utterances={"utt_id": range(0, 2002, 2)},
        llm_replies={
            "utt_id": [0, 0, 2, 4, 2000, 1],
            "status": ["ok", "ok", "ok", "error", "ok", "ok"],
            "reply": ["a", "b", None, "c", "", "d"],
        },
    )
    expected = [
        ("c", "train", 0, 0, 1998, 1000, 1, False),
        ("c", "train", 1, 2000, 2000, 1, 1, True),
    ]
    assert_rows_close(describing.generation_chunks(spark, tables_dir), expected)


def test_prompt_counts(spark, given):
    utterances = {
        "speaker_id": ["1", "2", "3", "3", None, "4", "4"],
        "accent": ["Welsh", "Unindentified", None, None, None, "Welsh", None],
        "snr": [5, 5, 7, 10, 1, 11, None],
    }
    expected = [
        ("prompt_new.txt", "a", 4, 2, 1),
        ("prompt_new_accent.txt", "Welsh b", 1, 1, 5),
        ("prompt_new_named.txt", "Ada a", 1, 1, 0),
    ]
    assert_rows_close(
        describing.distinct_prompt_counts(spark, given(utterances=utterances)), expected
    )


def test_sigma_outliers_use_per_metric_tolerance(spark, given):
    """An outlier among 14 equal values has a z-score of sqrt(14), or 3.74, between the tolerances 3.5 and 4."""
    values = [0] * 14 + [15, 900]
    splits = ["pretrain"] * 15 + ["dev"]
    utterances = {
        "snr": values,
        "c50": values,
        "speaking_rate": [7] + [None] * 15,
        "split": splits,
    }
    expected = [(0, "speaking_rate", 7, None), (14, "snr", 15, math.sqrt(14))]
    assert_rows_close(
        tagging.sigma_outliers(spark, given(utterances=utterances)), expected
    )


def test_counts_out_of_vocabulary_words(spark, given):
    tables_dir = given(
        utterances={
            "text": ["Öl, öl2ab", "ÖL's", "öl", None],
            "speaker_id": ["1", "1", None, "2"],
        },
        lexicon={"word": ["ab"]},
    )
    assert_rows_close(
        annotation.unknown_words(spark, tables_dir), [("s", 1, 1, 1), ("öl", 4, 3, 1)]
    )


def test_low_pitched_fast_speech_uses_speaker_mean_pitch_and_exclusive_rate_threshold(
    spark, given
):
    utterances = {
        "speaker_id": ["1", "1", "1", "2", "3"],
        "gender": [None, "male", "other", "female", "other"],
        "utterance_pitch_mean": [50, 10, math.nan, 31, 5],
        "speaking_rate": [41, 40, math.nan, 50, 50],
    }
    assert_rows_close(
        tagging.select_low_pitched_fast_speech(spark, given(utterances=utterances)),
        [(0, "1", 30, 41)],
    )
