"""Tests for padded batch inference and source separation, using synthetic signals and stub models."""

import math
import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tests.helpers import (
    create_df,
    decode_mono_signals,
    settings,
    make_sine_wave,
    collect_sorted,
    make_wav_bytes,
)
from vocalog.functions import wav
from vocalog.operators.acoustics import SEPARATOR_BATCHING, separate_vocals
from vocalog.operators.batching import (
    BatchConfig,
    Model,
    map_batches,
    summarise_padding,
)
from vocalog.plans import inference
from vocalog.queries import annotation
from vocalog.session import materialize
from vocalog.sources.datasets import read_dataset
from vocalog.sources.files import Folder
from vocalog.sources.outputs import get_latest_run

BATCH_INFO_SCHEMA = (
    "device string, loading string, call string, shape array<int>, intact boolean"
)


def witness(device):
    """Load a spy model that reports metadata about each input batch. Assumes every clip is a positive constant."""
    load_id = uuid.uuid4().hex

    def inspect_batch(batch):
        batch_info = {
            "device": device,
            "loading": load_id,
            "call": uuid.uuid4().hex,
            "shape": batch.samples.shape,
        }
        clips = zip(batch.samples, batch.lengths)
        return [
            batch_info | {"intact": bool(clip[:, :n].all() and not clip[:, n:].any())}
            for clip, n in clips
        ]

    return inspect_batch


def create_payloads_df(spark, payloads):
    return create_df(spark, "clip_id long, payload binary", enumerate(payloads))


def test_map_batches_respects_limits_and_balances_skewed_lengths(spark):
    lengths = [
        *np.random.default_rng(0).integers(1, 400, 300).tolist(),
        *[200] * 600,
        2500,
    ]
    clips_df = create_payloads_df(
        spark,
        [
            *(make_wav_bytes([9] * n) for n in lengths),
            None,
            b"junk",
            make_wav_bytes([]),
        ],
    )
    batch_config = BatchConfig(max_samples=1000, max_clips=6, devices=("a", "b"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df, skipped_df = map_batches(
            clips_df, Model("witness", witness), BATCH_INFO_SCHEMA, batch_config
        )
        result_df = materialize(result_df)
    assert collect_sorted(result_df, "clip_id", "n_samples", "intact") == [
        (k, n, True) for k, n in enumerate(lengths)
    ]
    assert collect_sorted(skipped_df) == [
        (901, "no_audio"),
        (902, "unreadable"),
        (903, "no_frames"),
    ]

    calls = (
        result_df.groupBy("batch_id", "call", "shape")
        .agg(collect_list("n_samples"), F.sum("n_padding"))
        .collect()
    )
    assert (
        len(calls)
        == len({call.call for call in calls})
        == summarise_padding(result_df)["n_batches"]
        < len(lengths) / 4
    )
    for _, _, shape, sizes, padding in calls:
        assert shape == [len(sizes), 1, max(sizes)] and len(sizes) <= 6
        assert padding == math.prod(shape) - sum(sizes) <= sum(sizes) / 4
        assert math.prod(shape) <= 1000 or sizes == [2500]
    model_loads = (
        result_df.groupBy("loading", "device")
        .agg(F.sum("n_samples").alias("n_samples"))
        .collect()
    )
    assert len(model_loads) == min(spark.sparkContext.defaultParallelism, 11)
    assert {row.device for row in model_loads} == {"a", "b"}
    assert max(row.n_samples for row in model_loads) < 1.5 * sum(lengths) / len(
        model_loads
    )


@pytest.mark.parametrize("name", ["tables", "odd"])
def test_rms_is_independent_of_batching(spark, request, name):
    folder = request.getfixturevalue(name)
    expected = [
        (
            clip_id,
            math.ceil(len(mono) * 16000 / rate),
            pytest.approx(np.sqrt(np.mean(mono**2)), rel=0.05),
        )
        for clip_id, (rate, mono) in sorted(decode_mono_signals(folder).items())
        if len(mono)
    ]
    assert (
        collect_sorted(
            annotation.batch_clips_by_length(spark, folder),
            "clip_id",
            "n_samples",
            "rms",
        )
        == expected
    )


def test_separation_writes_both_tracks_as_files_and_as_a_corpus(
    spark, output, tmp_path
):
    def load_model(device):
        def separate(batch):
            assert batch.sample_rate == 44100 and batch.samples.shape[:2] <= (8, 2)
            return np.stack([batch.samples * gain for gain in (1, 1, 4, 0.5)], axis=1)

        return separate

    payloads = [
        *(
            make_wav_bytes(make_sine_wave(200, 0.1 + k / 1000, 22050), 22050)
            for k in range(10)
        ),
        b"junk",
    ]
    rows = [
        (k, "dev" if k else "train", "own", (payload, None))
        for k, payload in enumerate(payloads)
    ]
    clips_df = create_df(
        spark,
        "clip_id long, split string, source string, speech struct<bytes: binary, path: string>",
        rows,
    )
    audio_folder = Folder.at(spark, str(tmp_path))
    files = inference.separate_tracks(
        clips_df,
        audio_folder,
        Model("gains", load_model),
        output,
        audio_column="speech",
    ).collect()

    run = get_latest_run(spark, output)
    clips_by_id = {row.clip_id: row for row in run.read().collect()}
    assert len(files) == 20 and collect_sorted(run.report("left_out")) == [
        (10, "unreadable")
    ]
    assert (
        clips_by_id[0].split,
        clips_by_id[0].source,
        run.read_json("summary.json")["n_batches"],
    ) == ("train", "own", 2)
    for file in files:
        content = Path(run.path, file.file_name).read_bytes()
        assert (content, file.file_name) == clips_by_id[file.clip_id][file.track]
        samples = wav.decode(content).samples
        original = wav.decode(payloads[file.clip_id]).samples
        assert (file.n_samples, file.rms) == (
            2 * len(original),
            pytest.approx(np.sqrt(np.mean(samples**2))),
        )
        gain = 0.5 if file.track == "vocals" else 6
        assert samples[::2] == pytest.approx(np.clip(original * gain, -1, 1), abs=0.01)


def test_separated_tracks_are_not_duplicated_on_disk(spark, output, tmp_path):
    noise = np.random.default_rng(0).integers(-8000, 8000, (4, 44100))
    rows = [
        (k, "train", (make_wav_bytes(pcm, 44100), None)) for k, pcm in enumerate(noise)
    ]
    clips_df = create_df(
        spark,
        "clip_id long, split string, audio struct<bytes: binary, path: string>",
        rows,
    )
    gain_model = Model(
        "gains",
        lambda device: lambda batch: np.stack(
            [batch.samples * 0.7, batch.samples * 0.3], axis=1
        ),
    )
    files = inference.separate_tracks(
        clips_df, Folder.at(spark, str(tmp_path)), gain_model, output
    ).collect()

    bytes_on_disk = sum(
        path.stat().st_size for path in Path(output).rglob("*") if path.is_file()
    )
    assert len(files) == 8 and bytes_on_disk < 1.1 * sum(file.n_bytes for file in files)
    clips_by_id = {row.clip_id: row for row in read_dataset(spark, output).collect()}
    run = get_latest_run(spark, output)
    for file in files:
        assert clips_by_id[file.clip_id][file.track] == (
            Path(run.path, file.file_name).read_bytes(),
            file.file_name,
        )


def test_separate_vocals_respects_downmix_option_and_validates_stem_shape(spark):
    stereo_df = create_payloads_df(
        spark, [make_wav_bytes([1000, 3000] * 50, 44100, channels=2)]
    )
    channel_model = Model(
        "channels", lambda device: lambda batch: batch.samples[:, :, None]
    )
    for downmix, expected_rms in [(True, [2000, 2000]), (False, [3000, 1000])]:
        (row,) = separate_vocals(
            stereo_df, channel_model, replace(SEPARATOR_BATCHING, downmix=downmix)
        ).rows.collect()
        assert [row.vocals_rms * 32768, row.others_rms * 32768] == pytest.approx(
            expected_rms
        )
    with pytest.raises(PySparkException, match="stems of the shape"):
        separate_vocals(
            stereo_df, Model("flat", lambda device: lambda batch: batch.samples)
        ).rows.collect()
