"""Tests for audio decoding and processing, using signals with known expected results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    create_df,
    decode_mono_signals,
    make_sine_wave,
    collect_sorted,
    make_wav_bytes,
)
from vocalog.functions import signal, wav
from vocalog.functions.wav import Sound
from vocalog.operators import acoustics, audio, frames
from vocalog.operators.batching import BATCH_STATS_COLUMNS, Model, as_batch_model
from vocalog.plans import export, inventory
from vocalog.queries import annotation
from vocalog.sources.files import Folder
from vocalog.sources.outputs import Run, get_latest_run
from vocalog.sources.tables import read_table


@pytest.fixture(params=["tables", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rms(samples):
    return math.sqrt(np.mean(samples**2))


def create_clips_df(spark, *signals, rate=16000):
    return create_df(
        spark,
        "clip_id long, payload binary",
        [(i, make_wav_bytes(samples, rate)) for i, samples in enumerate(signals)],
    )


def test_rms_and_peak_match_decoded_signals(spark, folder):
    expected = {
        clip_id: pytest.approx((rms(mono), abs(mono).max()))
        for clip_id, (_, mono) in decode_mono_signals(folder).items()
        if abs(mono).max(initial=0) >= 0.01
    }
    rows = annotation.map_audio_batches(spark, folder).collect()
    assert {row.clip_id: (row.rms, row.peak) for row in rows} == expected


@pytest.mark.parametrize("batch_size", [1, 4])
def test_map_audio_batches_clips_forwards_kwargs_and_runs_setup_once(spark, batch_size):
    setup_calls = spark.sparkContext.accumulator(0)

    def setup():
        setup_calls.add(1)
        return 100

    def score_batch(sounds, model, factor):
        return [
            {"score": model + factor * len(sound.samples), "batch": len(sounds)}
            for sound in sounds
        ]

    clips_df = create_clips_df(spark, *([1] * n for n in range(10))).coalesce(1)
    options = {
        "keep": lambda result: result["score"] > 104,
        "setup": setup,
        "batch_size": batch_size,
    }
    scored_df = audio.map_audio(
        clips_df, score_batch, "score int, batch int", factor=2, **options
    )
    rows = scored_df.collect()
    assert scored_df.columns == ["clip_id", "score", "batch"]
    assert [(row.clip_id, row.score) for row in rows] == [
        (n, 100 + 2 * n) for n in range(3, 10)
    ]
    assert (max(row.batch for row in rows), setup_calls.value) == (batch_size, 1)


@pytest.mark.parametrize("rate", [8000, 11025, 22050, 44100, 48000])
def test_resample_preserves_frequency_and_phase(rate):
    resampled = signal.resample(
        Sound(make_sine_wave(440, 1, rate, 0.5), rate), 16000
    ).samples
    assert len(resampled) == 16000
    assert resampled[100:-100] == pytest.approx(
        make_sine_wave(440, 1, 16000, 0.5)[100:-100], abs=1e-3
    )


def test_resample_removes_frequencies_above_nyquist():
    assert (
        rms(
            signal.resample(
                Sound(make_sine_wave(12000, 1, 44100, 0.5), 44100), 16000
            ).samples
        )
        < 0.01
    )


def test_prepare_waveforms_resamples_truncates_and_reports_unreadable_clips(
    spark, folder, output
):
    clips_df = read_table(spark, folder, "clips")
    signals = decode_mono_signals(folder)
    rows = export.prepare_waveforms(
        clips_df, read_table(spark, folder, "audio_files"), output
    ).collect()
    assert sorted(row.clip_id for row in rows) == sorted(signals)
    assert get_latest_run(spark, output).report(
        "unreadable_clips"
    ).count() == clips_df.count() - len(signals)
    for row in rows:
        (rate, mono), waveform = signals[row.clip_id], np.frombuffer(
            row.waveform, "<f4"
        )
        n_resampled = math.ceil(len(mono) * 16000 / rate)
        assert (row.source_rate, row.n_samples, row.was_cut) == (
            rate,
            min(n_resampled, 240000),
            n_resampled > 240000,
        )
        assert len(waveform) == row.n_samples
        assert row.rms == (
            pytest.approx(rms(mono[: 15 * rate]), rel=0.05) if n_resampled else None
        )
        assert rate != 16000 or np.array_equal(waveform, mono[:240000])


def make_stub_model(predict_fn):
    return Model("made up", lambda device: as_batch_model(predict_fn))


def test_score_clips_resamples_to_16_khz_and_truncates_quality_input_to_15_seconds(
    spark,
):
    pitch_model = make_stub_model(
        lambda sound: {
            "pitch": [float(sound.sample_rate)],
            "periodicity": [float(len(sound.samples))],
        }
    )
    quality_model = make_stub_model(
        lambda sound: {"stoi": 0.5, "sdr": float(len(sound.samples)), "pesq": 2.0}
    )
    scored_df, _ = acoustics.score_clips(
        create_clips_df(spark, [0] * 160_000, rate=8000),
        acoustics.AcousticModels(pitch_model, None, quality_model),
    )
    assert collect_sorted(scored_df.drop(*BATCH_STATS_COLUMNS)) == [
        (0, [16000], [320_000], 0.5, 240_000, 2)
    ]
    with pytest.raises(ValueError, match="at least one model"):
        acoustics.score_clips(create_clips_df(spark), acoustics.AcousticModels())


def test_segments_cover_exactly_the_speech_frames(spark):
    speech_mask = [True, False, False, True, True, False]
    noise_model = make_stub_model(
        lambda sound: {
            "snr": [1.0, 99.0, 99.0, 2.0, 6.0, 99.0],
            "c50": [1.0] * 6,
            "speech": speech_mask,
        }
    )
    scored_df, _ = acoustics.score_clips(
        create_clips_df(spark, [0]), acoustics.AcousticModels(noise=noise_model)
    )
    (row,) = frames.compute_clip_measures(
        scored_df, acoustics.explode_segments(scored_df)
    ).collect()
    assert row.asDict() == {
        "clip_id": 0,
        "snr": 3,
        "c50": 1,
        "speech_duration": pytest.approx(3 * 270 / 16000),
    }


def test_wav_layout_from_columns_and_files_matches_decoder(spark, tmp_path):
    valid_wav = make_wav_bytes(range(10), 8000, 2)
    list_chunk = b"LIST\x03\0\0\0abc\0"
    # Simulate corruption by truncating at every offset and overwriting each header byte.
    payloads = [valid_wav[:size] for size in range(len(valid_wav) + 1)]
    payloads += [
        valid_wav[:k] + bytes([value]) + valid_wav[k + 1 :]
        for k in range(44)
        for value in (0, 255)
    ]
    payloads += [
        make_wav_bytes(range(6), before_data=list_chunk * n) for n in (1, 2, 3, 50)
    ]
    for k, payload in enumerate(payloads):
        (tmp_path / str(k)).write_bytes(payload)
    files_df = create_df(
        spark,
        "name string, content binary",
        [(str(k), payload) for k, payload in enumerate(payloads)],
    )
    expected = [layout and layout[:3] for layout in map(wav.read_layout, payloads)]
    layouts_df = files_df.select(
        wav.wav_layout("content"),
        Folder.at(spark, str(tmp_path)).layout(col("name"))["layout"],
    )
    assert layouts_df.collect() == list(zip(expected, expected))


def test_file_inspection_reads_only_headers(spark, tmp_path):
    """Use a sparse file that exceeds Spark's size limit for a column value without consuming disk space."""
    size = 3 * 2**30
    with open(tmp_path / "long.wav", "wb") as file:
        file.write(make_wav_bytes([])[:40] + size.to_bytes(4, "little"))
        file.truncate(44 + size)
    (duration_row,) = collect_sorted(
        inventory.list_exported_audio(spark, str(tmp_path)), "seconds"
    )
    paths = [
        "long.wav",
        f"{tmp_path}/long.wav",
        f"file://{tmp_path}/long.wav",
        "gone.wav",
        ".",
        None,
    ]
    clips_df = create_df(
        spark,
        "clip_id long, audio struct<bytes: binary, path: string>",
        enumerate((None, p) for p in paths),
    )
    inspected_rows = collect_sorted(
        audio.inspect_audio(clips_df, Folder.at(spark, str(tmp_path))),
        "clip_id",
        "status",
        "duration",
    )
    assert duration_row == (size / 32000,)
    assert [row[1:] for row in inspected_rows] == [("ok", *duration_row)] * 3 + [
        ("file_absent", None)
    ] * 2 + [("no_audio", None)]


def test_map_audio_limits_batches_to_a_few_megabytes(spark, tmp_path):
    def serialize_batch(sounds):
        return [
            {"n_sounds": len(sounds), "waveform": sound.samples.tobytes()}
            for sound in sounds
        ]

    payload = make_wav_bytes(make_sine_wave(200, 10))
    run = Run(spark, str(tmp_path))
    clips_df = create_df(
        spark, "clip_id long, payload binary", [(k, payload) for k in range(40)]
    ).coalesce(1)
    run.write(
        audio.map_audio(clips_df, serialize_batch, "n_sounds int, waveform binary")
    )
    rows = run.read().drop("waveform").collect()
    assert (
        len(rows) == 40 and max(row.n_sounds for row in rows) * len(payload) < 4 * 2**20
    )
