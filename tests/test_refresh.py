"""Tests for incremental corpus refresh. All recordings, models and texts are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_tables_equal
from tests.helpers import create_df, collect_sorted, make_wav_bytes, with_read_counter
from vocalog.operators import changes
from vocalog.operators.acoustics import AcousticModels
from vocalog.operators.batching import Model, as_batch_model
from vocalog.operators.generation import GenerationConfig
from vocalog.operators.prompts import PromptSettings
from vocalog.plans.recipes import AnnotationInputs
from vocalog.plans.refresh import refresh_corpus
from vocalog.plans.strict import DataValidationError
from vocalog.sources.files import Folder
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.tables import read_settings, read_table

CLIPS_SCHEMA = "clip_id long, shard string, row_no int, text string, audio struct<bytes: binary, path: string>"
PROMPT_SETTINGS = PromptSettings(single_speaker=True, speaker_name="Ada")


def recording(level):
    return make_wav_bytes([level] * 1600)


def clip(clip_id, text="ab öl", level=None, path=None):
    return (
        clip_id,
        f"{clip_id // 10}.parquet",
        clip_id % 10,
        text,
        (None if path else recording(level or 100), path),
    )


def models(heard, model_name="first"):
    def estimate_noise(audio):
        heard.add(1)
        return {
            "snr": [float(audio.samples[0]) * 3000] * 5,
            "c50": [50.0] * 5,
            "speech": [True] * 5,
        }

    def fixed(**outputs):
        return Model(model_name, lambda device: as_batch_model(lambda audio: outputs))

    noise_model = Model(model_name, lambda device: as_batch_model(estimate_noise))
    return AcousticModels(
        fixed(pitch=[90.0, 110.0], periodicity=[1.0, 1.0]),
        noise_model,
        fixed(stoi=0.9, sdr=20.0, pesq=3.0),
    )


@pytest.fixture
def heard(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def refresh(spark, odd, tmp_path, output, heard):
    """Provide a function that refreshes the corpus and returns the state, change counts and clips processed per step."""
    base_inputs = AnnotationInputs(
        read_table(spark, odd, "lexicon"),
        Folder.at(spark, str(tmp_path)),
        models=models(heard),
    )
    scheme = read_settings(spark, odd).scheme("v2")

    def run(clips, into=output, using=None, **options):
        inputs = replace(base_inputs, **using or {})
        state_df = refresh_corpus(
            create_df(spark, CLIPS_SCHEMA, clips),
            inputs,
            scheme,
            PROMPT_SETTINGS,
            into,
            **options,
        )
        *change_counts, step_counts = (
            get_latest_run(spark, into).read_json("summary.json").values()
        )
        return state_df, change_counts, list(step_counts.values())

    return run


def test_incremental_refresh_processes_only_new_and_changed_clips_and_matches_full_refresh(
    spark, refresh, heard, tmp_path, output
):
    (tmp_path / "edited.wav").write_bytes(recording(200))
    file_clips = [
        clip(4, path="edited.wav"),
        clip(5, path="late.wav"),
        clip(6, path="never.wav"),
    ]
    assert refresh([clip(0), clip(1), clip(2), clip(3), *file_clips])[1:] == (
        [7, 0, 0, 0],
        [7, 7, 7, 5],
    )
    assert heard.value == 5

    (tmp_path / "edited.wav").write_bytes(recording(300))
    (tmp_path / "late.wav").write_bytes(recording(400))
    updated_clips = [
        clip(0),
        clip(1, text="a"),
        clip(2, level=900),
        *file_clips,
        clip(10),
    ]
    state_df, change_counts, step_counts = refresh(updated_clips)
    assert (change_counts, step_counts[:3], heard.value) == (
        [1, 4, 2, 1],
        [4, 4, 2],
        5 + 4,
    )
    assert collect_sorted(state_df.filter("change = 'unchanged'"), "clip_id") == [
        (0,),
        (6,),
    ]
    files = collect_sorted(
        state_df.filter("file_name != ''"), "clip_id", "export_folder", "file_name"
    )
    contents = [Path(output, folder, name).read_bytes() for _, folder, name in files]
    assert contents == [recording(level) for level in (100, 100, 900, 300, 400, 100)]
    run = get_latest_run(spark, output)
    assert (
        collect_sorted(run.report("removed_clips"), "clip_id") == [(3,)]
        and run.report("superseded_files").count() == 3
    )

    full_df, _, _ = refresh(updated_clips, into=str(tmp_path / "full"))
    assert_tables_equal(
        state_df.drop("change", "export_folder"),
        full_df.drop("change", "export_folder").toArrow(),
    )


def test_model_or_generator_change_recomputes_dependent_steps_and_resumes_after_failure(
    spark, refresh, heard, output
):
    clips = [clip(0), clip(1)]
    overrides = {"models": models(heard, "second")}
    refresh(clips)
    with pytest.raises(PySparkException, match="generator failed"):
        refresh(
            clips,
            using=overrides,
            writer=GenerationConfig(lambda: lambda requests: [], "mute", attempts=1),
        )
    assert get_latest_run(spark, output).name == "run-000001" and heard.value == 4

    generation_config = GenerationConfig(
        lambda: lambda requests: ["Hello."] * len(requests), "greeter"
    )
    state_df, *counts = refresh(clips, using=overrides, writer=generation_config)
    assert (
        counts == [[0, 2, 0, 0], [0, 0, 0, 2]]
        and collect_sorted(state_df, "text_description") == [("Hello.",)] * 2
    )
    assert (
        refresh(clips, using=overrides, writer=generation_config)[1:]
        == ([0, 0, 2, 0], [0, 0, 0, 0])
        and heard.value == 4
    )


def test_clips_and_segments_are_read_once_for_hashing_and_once_for_processing(
    spark, odd, tmp_path, output
):
    (tmp_path / "named.wav").write_bytes(recording(200))
    create_df(
        spark, CLIPS_SCHEMA, [clip(2), clip(1, path="named.wav"), clip(0)]
    ).write.parquet(str(tmp_path / "clips"))
    clips_df, n_clip_reads = with_read_counter(
        spark.read.parquet(str(tmp_path / "clips")), "audio"
    )
    segments_df = create_df(
        spark,
        "clip_id long, seg_no int, seg_start double, seg_end double",
        [(0, 0, 0.0, 0.1)] * 2,
    )
    segments_df, n_segment_reads = with_read_counter(segments_df, "seg_end")
    lexicon_df = read_table(spark, odd, "lexicon")
    tracks_df = read_table(spark, odd, "clip_tracks")
    inputs = AnnotationInputs(
        lexicon_df, Folder.at(spark, str(tmp_path)), tracks_df, segments_df
    )
    tagged_df = clips_df.selectExpr("*", "array(text) AS tags")
    state_df = refresh_corpus(
        tagged_df,
        inputs,
        read_settings(spark, odd).scheme("v2"),
        PROMPT_SETTINGS,
        output,
    )
    assert (n_clip_reads.value, n_segment_reads.value) == (2 * 3, 2 * 2)
    assert collect_sorted(state_df, "clip_id", "source") == [
        (0, "bytes"),
        (1, "path"),
        (2, "bytes"),
    ]
    run = get_latest_run(spark, output)
    (part_file,) = Path(run.path).glob("data/*/part-*")
    assert pq.ParquetFile(part_file).read()["row_no"].to_pylist() == [0, 1, 2]
    assert run.read_json("summary.json")["n_new"] == 3


def test_refresh_handles_missing_text_and_audio_shared_files_and_empty_input(
    spark, refresh, output
):
    shared_file_clip = (1, *clip(0)[1:])
    empty_clip = (2, "0.parquet", 2, None, None)
    state_df, change_counts, _ = refresh([clip(0), shared_file_clip, empty_clip])
    assert change_counts == [3, 0, 0, 0]
    assert collect_sorted(
        state_df.filter("NOT kept"), "clip_id", "file_name", "speaking_rate", "noise"
    ) == [(2, "", None, None)]

    assert refresh([shared_file_clip, empty_clip])[1] == [0, 0, 2, 1]
    assert get_latest_run(spark, output).report("superseded_files").isEmpty()
    for invalid_id_clips in (
        [shared_file_clip, shared_file_clip],
        [(None, *shared_file_clip[1:])],
    ):
        with pytest.raises(DataValidationError, match="id of their own"):
            refresh(invalid_id_clips)

    state_df, change_counts, _ = refresh([])
    assert state_df.isEmpty() and change_counts == [0, 0, 0, 2]
    superseded_df = get_latest_run(spark, output).report("superseded_files")
    assert collect_sorted(superseded_df) == [
        ("audio/run-000001", "audio_outputs/0_row0.wav")
    ]


def test_digests_detect_value_changes_and_ignore_row_order_and_duplicates(spark):
    versions = [
        [(1, 2), (3, 4)],
        [(3, 4), (1, 2), (1, 2)],
        [(1, 2)],
        [(2, 1)],
        [(1, None)],
        [(None, 1)],
    ]
    df = create_df(
        spark,
        "clip_id int, a int, b int",
        [(clip_id, *row) for clip_id, rows in enumerate(versions) for row in rows],
    )
    base_digest, *other_digests = (
        digest
        for _, digest in collect_sorted(
            changes.compute_clip_digests(df, ["a", "b"], "digest")
        )
    )
    assert base_digest == other_digests[0] and len(set(other_digests)) == len(
        other_digests
    )
