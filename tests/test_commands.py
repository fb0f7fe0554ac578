"""CLI tests, from raw files to a described corpus. All audio and text is synthetic."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.helpers import (
    make_encoded_wav,
    make_sine_wave,
    collect_sorted,
    make_wav_bytes,
)
from vocalog import cli
from vocalog.commands import updating
from vocalog.commands.inputs import GeneratorOptions
from vocalog.operators.batching import as_batch_model
from vocalog.sources.datasets import read_dataset
from vocalog.sources.outputs import get_latest_run


def shouting():
    return lambda requests: [
        request.messages[0]["content"].upper() for request in requests
    ]


def reporting():
    return lambda requests: [
        f"{len(requests)} at {req.sampling.temperature} {req.key.hex()}"
        for req in requests
    ]


def pitch_model(device):
    """Return a stub pitch model. Recordings are one second long, so the peak FFT bin is the pitch in Hz."""

    def estimate_pitch(batch):
        peak_bins = abs(np.fft.rfft(batch.samples[:, 0])).argmax(axis=1)
        return [
            {"pitch": [float(hertz)] * 2, "periodicity": [1.0] * 2}
            for hertz in peak_bins
        ]

    return estimate_pitch


def noise_model(device):
    speech_mask = [12 <= k < 47 for k in range(59)]
    return as_batch_model(
        lambda audio: {"snr": [40.0] * 59, "c50": [55.0] * 59, "speech": speech_mask}
    )


def quality_model(device):
    return as_batch_model(lambda audio: {"stoi": 0.9, "sdr": 20.0, "pesq": 3.0})


def separator(device):
    return lambda batch: np.stack([batch.samples / 4] * 4, axis=1)


MODEL_ARGS = "--lexicon @/lexicon.parquet " + " ".join(
    f"--{kind}-model tests.test_commands:{kind}_model"
    for kind in ("pitch", "noise", "quality")
)
METRIC_VALUES = {
    "snr": 50.0,
    "c50": 58.0,
    "speaking_rate": 12.5,
    "utterance_pitch_std": 30.0,
    "si-sdr": 20.0,
    "pesq": 3.0,
}


def annotated(n_rows, **columns):
    return {name: [value] * n_rows for name, value in (METRIC_VALUES | columns).items()}


@pytest.fixture
def command(spark, tmp_path, odd):
    """Return a CLI runner that expands `~` to the test's temp directory and `@` to the tables directory."""
    return lambda line: cli.main(
        [arg.replace("~", str(tmp_path)).replace("@", odd) for arg in line.split()],
        spark,
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: read_dataset(spark, str(tmp_path / name))


@pytest.fixture
def put(tmp_path):
    def write_file(name, content):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, dict):
            pq.write_table(pa.table(content), path)
        else:
            path.write_bytes(content.encode() if isinstance(content, str) else content)

    return write_file


def recording(hertz):
    signal = np.r_[np.zeros(3200), make_sine_wave(hertz, 0.6), np.zeros(3200)]
    return make_wav_bytes(
        signal + np.random.default_rng(hertz).normal(0, 20, len(signal))
    )


@pytest.fixture
def raw(put):
    """Write a directory of shards with only audio, text and speaker ID columns."""
    for shard, speaker, pitches in [
        ("Ada_voice_1", "1", [200, 220, 0]),
        ("2_Bo", "2", [100, 110]),
    ]:
        audio = [
            {"bytes": recording(hertz) if hertz else b"junk", "path": f"{hertz}.flac"}
            for hertz in pitches
        ]
        columns = {
            "audio": audio,
            "text": ["ab öl"] * len(audio),
            "speaker_id": [speaker] * len(audio),
        }
        put(f"raw/{shard}.parquet", columns)


def test_step_by_step_from_raw_shards_to_descriptions(
    spark, command, read, put, raw, tmp_path
):
    put("rosters/a.tsv", "READER\tGENDER\tSUBSET\n1\tF\ttrain\tAda\n2\tM\ttrain\tBo\n")
    command("export-audio --source ~/raw --output ~/exported")
    command(f"annotate --source ~/exported {MODEL_ARGS} --output ~/annotated")
    command(
        "attach-file-names --first ~/exported --second ~/annotated --output ~/annotated"
    )
    command(
        "list-orphans --source ~/annotated --audio-folder ~/exported/run-000001/audio_outputs --output ~/orphans"
    )
    command("drop-incomplete --source ~/annotated --output ~/work --columns snr c50")
    command(
        "add-gender --source ~/work --rosters ~/rosters --layout tabbed --output ~/work --strict"
    )
    command("tag-shards --source ~/work --output ~/work --labels v2 --edges v2")
    command(
        "relabel-word-rate --folder ~/work --audio-folder ~/exported/run-000001/audio_outputs"
    )
    command("rename-speaker-shards --source ~/work --output ~/work")
    command("describe-speakers --source ~/work --output ~/described")

    assert collect_sorted(read("orphans"), "path", "reason") == [
        ("audio_outputs/Ada_voice_1_row2.wav", "row_dropped")
    ]
    rows = sorted(read("described").collect(), key=lambda row: (row.folder, row.row_no))
    expected = [("1_Ada", "female", 2)] * 2 + [("2_Bo", "male", 2)] * 2
    assert [(row.folder, row.gender, row.computed_rate) for row in rows] == expected
    assert [row.utterance_pitch_mean for row in rows] == pytest.approx(
        [200, 220, 100, 110], rel=0.05
    )
    assert all(
        row.speaker_name in row.text_description
        and row.reverberation in row.text_description
        for row in rows
    )


def test_describe_voice_runs_end_to_end_and_is_idempotent(command, read, raw, tmp_path):
    for _ in range(2):
        command(
            f"describe-voice --source ~/raw --speaker-name Cy {MODEL_ARGS} --output ~/voice"
        )
    assert [
        "Cy" in text
        for (text,) in collect_sorted(read("voice/described"), "text_description")
    ] == [True] * 4
    assert not list(tmp_path.glob("voice/*/run-000002"))


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("annotate --lexicon @/lexicon.parquet", "your own models"),
        (
            "describe-voice --lexicon @/lexicon.parquet --speaker-name Cy",
            "your own models",
        ),
        ("split-vocals", "separator is needed"),
    ],
)
def test_missing_model_raises_without_writing_output(
    command, raw, tmp_path, line, message
):
    with pytest.raises(ValueError, match=message):
        command(f"{line} --source ~/raw --output ~/out")
    assert not (tmp_path / "out").exists()


def test_reads_audio_by_path_and_computes_speaking_rate_without_segments(
    command, read, put, tmp_path
):
    put("elsewhere/a.wav", recording(100))
    put("raw/b.wav", make_wav_bytes([0] * 8000))
    audio = [
        {"bytes": None, "path": path}
        for path in (f"{tmp_path}/elsewhere/a.wav", "b.wav", "gone.wav")
    ]
    put(
        "raw/0.parquet",
        {"audio": [*audio, {"bytes": b"junk", "path": None}], "text": ["123"] * 4},
    )
    command(
        "annotate --source ~/raw --lexicon @/lexicon.parquet --rate-only --output ~/annotated"
    )
    command("export-audio --source ~/raw --output ~/exported")
    expected = [
        (0, "ok", 3),
        (1, "ok", 6),
        (2, "file_absent", None),
        (3, "unreadable", None),
    ]
    assert (
        collect_sorted(read("annotated"), "row_no", "audio_status", "speaking_rate")
        == expected
    )
    assert collect_sorted(read("exported"), "row_no", "n_bytes") == [
        (0, 32044),
        (1, 16044),
        (2, None),
        (3, 4),
    ]


def test_tag_manifests_with_custom_columns_and_partial_models(
    spark, command, read, put, tmp_path
):
    put("waves/a.wav", recording(100))
    put("lists/junk.wav", "junk")
    put(
        "lists/m.csv",
        f'id,words,file\n1,"1,2",{tmp_path}/waves/a.wav\n2,3,junk.wav\n3,4,gone.wav\n4,5,6,7\n',
    )
    line = "tag-manifests --manifests ~/lists/m.csv --lexicon @/lexicon.parquet --audio-column file --output ~/out"
    command(
        f"{line} --text-column words --quality-model tests.test_commands:quality_model"
    )
    assert collect_sorted(
        read("out/tagged"),
        "line_no",
        "split",
        "phoneme_rate",
        "speaking_rate",
        "sdr_noise",
    ) == [
        (2, "train", 3, "very slowly", "noisy"),
        (3, "train", None, None, None),
        (4, "train", None, None, None),
    ]
    import_run, tag_run = (
        get_latest_run(spark, f"{tmp_path}/out/{stage}")
        for stage in ("imported", "tagged")
    )
    reports = (
        tag_run.report("unreadable_recordings"),
        tag_run.report("dead_paths"),
        import_run.report("rejected_lines"),
    )
    assert [collect_sorted(report, "line_no") for report in reports] == [
        [(3,)],
        [(4,)],
        [(5,)],
    ]

    put(
        "tracks.parquet",
        {
            "audio_path": ["junk.wav"],
            "snr": [[10.0, 0.0, 30.0]],
            "c50": [[1.0, 0.0, 1.0]],
        },
    )
    command(f"{line} --text-column words --tracks ~/tracks.parquet")
    assert collect_sorted(
        read("out/tagged").dropna(subset="noise"), "line_no", "snr"
    ) == [(3, 20)]
    put(
        "segments.parquet",
        {
            "audio_path": ["junk.wav"],
            "seg_no": [0],
            "seg_start": [0.02],
            "seg_end": [0.52],
        },
    )
    command(
        f"{line} --text-column words --tracks ~/tracks.parquet --segments ~/segments.parquet"
    )
    assert collect_sorted(
        read("out/tagged").dropna(subset="noise"), "snr", "phoneme_rate"
    ) == [(30, 2)]
    with pytest.raises(ValueError, match="needs the columns"):
        command(line)


def test_describe_corpora_with_custom_speaker_column(command, read, put, tmp_path):
    for corpus, pitches in (("books", [100, 150]), ("talks", [200])):
        columns = {
            "id": pitches,
            "reader": pitches,
            "text": ["ab"] * len(pitches),
            "gender": ["male"] * len(pitches),
        }
        put(
            f"{corpus}/0.parquet",
            {
                "audio": [{"bytes": recording(hertz), "path": ""} for hertz in pitches],
                **columns,
            },
        )
    put("names.json", '{"150": "Bo"}')
    options = "--speaker-column reader --speaker-names ~/names.json"
    command(
        f"describe-corpora --sources ~/books ~/talks {MODEL_ARGS} --id-column id {options} --output ~/out"
    )
    command(f"describe --source ~/out/merged {options} --output ~/again")
    assert collect_sorted(
        read("out/merged"), "corpus", "id", "pitch", "audio.bytes"
    ) == [
        ("books", 100, "very low-pitch", recording(100)),
        ("books", 150, "moderate pitch", recording(150)),
        ("talks", 200, "very high-pitch", recording(200)),
    ]
    assert [
        text.split()[0]
        for _, text in collect_sorted(read("again"), "id", "text_description")
    ] == ["The", "Bo", "The"]
    assert collect_sorted(read("again"), "id", "text_description") == collect_sorted(
        read("out/merged"), "id", "text_description"
    )
    assert json.loads((tmp_path / "out/tagged/run-000001/edges.json").read_text())[
        "pitch_bins_male"
    ][::7] == [100, 200]


def test_describe_speaker_folder_sends_one_request_per_row(
    command, read, put, tmp_path
):
    put("audio/a.wav", recording(100))
    for shard in ("Ada_voice_1", "1_Ada", "nameless"):
        put(f"shards/{shard}.parquet", annotated(3, text="a b", file_name="a.wav"))
    generator_args = "--generator tests.test_commands:reporting --batch-size 2 --save-every 1 --temperature 0.2"
    command(
        f"describe-speaker-folder --source ~/shards --audio-folder ~/audio {generator_args} --output ~/out"
    )
    rows = set(collect_sorted(read("out/described"), "folder", "text_description"))
    assert [(folder, text[:8]) for folder, text in rows] == [("1_Ada", "2 at 0.2")] * 6
    assert (
        len(list(tmp_path.glob("out/described/progress/*/folder=1_Ada/*.parquet"))) == 3
    )


@pytest.mark.parametrize(
    "name",
    ["describe", "describe-speakers", "describe-voice", "describe-corpora", "resume"],
)
def test_describe_commands_share_generator_options(name):
    line = f"{name} --endpoints a b --model m --temperature 0 --save-every 7 --per-row"
    args = vars(cli.build_parser().parse_args(line.split()))
    del args["command"]
    config = GeneratorOptions(**args).writer()
    assert (
        config.name,
        config.sampling.temperature,
        config.save_every,
        args["per_row"],
    ) == ("m", 0, 7, True)


def test_relabelling_a_folder_keeps_skipped_new_and_replaced_shards(command, read, put):
    put(
        "audio/a.wav", make_encoded_wav([0.0] * 100, "pcm24", extensible=True, rate=100)
    )
    put("work/rated.parquet", annotated(2, text="a b", file_name="a.wav"))
    put("work/skipped.parquet", annotated(1))
    command("relabel-word-rate --folder ~/work --audio-folder ~/audio")
    assert (
        collect_sorted(read("work"), "computed_rate", "speaking_rate")
        == [(None, "12.5")] + [(2, "very slowly")] * 2
    )
    put("work/new.parquet", annotated(2, text="a b c", file_name="a.wav"))
    put("work/rated.parquet", annotated(1, text="a", file_name="a.wav"))
    assert read("work").count() == 4
    command("relabel-word-rate --folder ~/work --audio-folder ~/audio")
    assert collect_sorted(read("work"), "computed_rate") == [(None,), (1,), (3,), (3,)]


def test_watch_commands_infer_schema_and_report_missing_columns(
    command, read, put, tmp_path
):
    put(
        "inbox/a.parquet",
        annotated(2, phonemes="ab", reader=7, gender="male", utterance_pitch_mean=90.0),
    )
    command("watch-tags --source ~/inbox --output ~/out")
    command(
        'watch-pitch --source ~/inbox --output ~/out --new-names {"reader":"speaker_id"}'
    )
    tagged = collect_sorted(
        read("out/tagged/data"), "shard", "row_no", "phonemes", "sdr_noise"
    )
    assert tagged == [("a.parquet", k, "ab", "noisy") for k in range(2)]
    assert collect_sorted(read("out/speakers/data"), "speaker_id", "n_values") == [
        (7, 2)
    ]
    with pytest.raises(ValueError, match="annotated_at"):
        command("watch-noise --source ~/inbox --output ~/out")
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="give a schema"):
        command("watch-measures --source ~/empty --output ~/out")
    command("watch-measures --source ~/empty --output ~/out --schema `snr`double")
    assert read("out/statistics/data").isEmpty()


def test_audio_commands(command, read, raw, tmp_path):
    command("export-preview --source ~/raw --output ~/preview --rows 1")
    command("prepare-waveforms --source ~/raw --output ~/waveforms --rate 8000")
    command(
        "separate --source ~/raw --devices a b --separator tests.test_commands:separator --output ~/vocals"
    )
    command("check-audio --source ~/raw --output ~/checked")
    assert sorted(path.name for path in tmp_path.glob("preview/*/preview/*/*")) == [
        "100.wav",
        "200.wav",
    ]
    assert collect_sorted(read("waveforms"), "n_samples") == [(8000,)] * 4
    assert collect_sorted(read("vocals"), "n_samples") == [(44100,)] * 4
    assert collect_sorted(read("checked"), "status", "duration") == [
        ("ok", 1.0)
    ] * 4 + [("unreadable", None)]


def test_ingests_raw_files_into_tables(command, read, put):
    put("waves/7/deep ü/a+1.wav", recording(100))
    put("waves/8/b.wav", recording(200))
    put("prompts.txt", "a+1 First\nb Old\nb Second\n")
    put("manifests/m.csv", 'audio,transcript\n8/b.wav,"Say, ""hi"""\ngone.wav,x\n')
    command(
        "build-speaker-tables --waves ~/waves --transcripts ~/prompts.txt --output ~/tables"
    )
    command(
        "import-manifests --manifests ~/manifests --audio-store ~/waves --output ~/imported"
    )
    assert collect_sorted(
        read("tables"), "speaker_id", "audio.path", "transcription_normalised"
    ) == [
        ("7", "7/deep ü/a+1.wav", "first"),
        ("8", "8/b.wav", "second"),
    ]
    assert len(set(collect_sorted(read("tables"), "shard", "row_no"))) == 2
    assert collect_sorted(read("imported"), "transcript", "audio.bytes") == [
        ('Say, "hi"', recording(200)),
        ("x", None),
    ]


def test_fitted_edges_can_be_used_for_tagging(command, read):
    common_args = '--sources @/utterances.parquet --leading-split train --no-quality --tolerances {"noise":null}'
    command(f"fit-edges {common_args} --output ~/fit")
    command(f"tag {common_args} --outputs ~/fitted")
    command(
        "tag --sources @/utterances.parquet --outputs ~/saved --no-quality --edges ~/fit/run-000001/edges.json"
    )
    assert collect_sorted(read("saved"), "utt_id", "noise", "pitch") == collect_sorted(
        read("fitted"), "utt_id", "noise", "pitch"
    )
    assert "sdr_noise" not in read("saved").columns
    with pytest.raises(ValueError, match="Saved edges"):
        command(f"fit-edges {common_args} --output ~/fit --edges v1")


def test_merging_by_position_across_different_shards(command, read, put):
    put("audio/train/0.parquet", {"id": ["a", "b"]})
    put("audio/train/1.parquet", {"id": ["c"]})
    put("audio/dev/0.parquet", {"id": ["d"]})
    put(
        "meta/train/all.parquet",
        {"id": ["a", "b", "c"], "score": [1, 2, 3], "junk": [0, 0, 0]},
    )
    put("meta/dev/all.parquet", {"id": ["d"], "score": [4], "junk": [0]})
    command(
        "merge --source ~/audio --metadata ~/meta --output ~/merged --id-column id --drop junk --strict"
    )
    command(
        'unite --sources ~/audio ~/meta --output ~/united --new-names {"~/meta":{"score":"mark"}}'
    )
    assert collect_sorted(read("merged"), "id", "score") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert collect_sorted(read("united").filter("id = 'd'"), "corpus", "mark") == [
        ("audio", None),
        ("meta", 4),
    ]


def test_settings_file_with_custom_generator(command, read, put, tmp_path):
    for split in ("train", "test"):
        put(
            f"tagged/{split}/0.parquet",
            {"gender": ["male", "female", "other"], "speaker_id": [1, 2, 3]},
        )
    put("templates/prompt_new.txt", "a [gender] voice")
    put("templates/prompt_new_named.txt", "[speaker_name]")
    put("names.json", '{"2": "Zoë"}')
    paths = {
        "source": "tagged",
        "output": "described",
        "templates": "templates",
        "speaker_names": "names.json",
    }
    options = {
        "generator": "tests.test_commands:shouting",
        "splits": "train+dev",
        "max_rows": 1,
    }
    put(
        "job.json",
        json.dumps(
            {key: str(tmp_path / name) for key, name in paths.items()} | options
        ),
    )
    command("describe --settings ~/job.json --max-rows 2")
    assert collect_sorted(read("described"), "split", "text_description") == [
        ("train", "A MALE VOICE"),
        ("train", "ZOË"),
    ]


def test_resuming_from_checkpoint_folders(command, read, put):
    put("tagged/s.parquet", {"gender": ["male", None]})
    put("templates/prompt_new.txt", "[gender]")
    put("stopped/s/checkpoint-1.json", '["restored é"]')
    generator_args = "--generator tests.test_commands:shouting"
    command(
        f"resume --source ~/tagged --checkpoints ~/stopped --output ~/done --templates ~/templates {generator_args}"
    )
    assert collect_sorted(read("done"), "row_no", "text_description") == [
        (0, "restored é"),
        (1, "UNKNOWN"),
    ]


def test_corrupt_shard_fails_list_orphans_but_not_export_audio(
    spark, command, put, raw, tmp_path
):
    put("raw/broken.parquet", b"junk" * 9)
    command("export-audio --source ~/raw --output ~/exported")
    unreadable_df = get_latest_run(spark, str(tmp_path / "exported")).report(
        "unreadable_shards"
    )
    assert collect_sorted(unreadable_df, "shard") == [("broken.parquet",)]
    with pytest.raises(Py4JJavaError):
        command(
            "list-orphans --source ~/raw --audio-folder @/wav_listing.parquet --output ~/orphans --columns text"
        )


@pytest.mark.parametrize(
    "line",
    [
        "remove-bad-samples --source @/utterances.parquet --lists ~/lists --excluded-speakers 7 --output ~/out",
        "keep-clean --source @/utterances.parquet --min-snr 40 --output ~/out",
        "upsert --delivery @/utterances.parquet --table ~/table --snapshot ~/out",
        "retag --source @/utterances.parquet --table ~/out",
        "tag-shards --source @/utterances.parquet --no-pitch --output ~/out",
        "collect-answers --source @/utterances.parquet --log @/llm_replies.parquet --output ~/out",
        "write-prompts --source @/utterances.parquet --templates ~/templates --output ~/out",
        "count-values --source @/utterances.parquet --columns gender snr --output ~/out",
        "count-rows --source @ --output ~/out",
        "check-columns --source @/utterances.parquet --modes new --output ~/out",
        "histograms --source @/utterances.parquet --output ~/out",
        "query --name statistics.corpus_summary --tables @ --output ~/out",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_publish_non_empty_output(spark, command, put, tmp_path, line):
    put("lists/bad_samples.txt", "bad1.wav\n")
    put("templates/prompt_new.txt", "[gender]")
    command(line)
    assert not get_latest_run(spark, str(tmp_path / "out")).read().isEmpty()


def test_show_prints_schema(command, capsys):
    command("show --source @/utterances.parquet --columns corpus snr --rows 2")
    assert "snr: double" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "table", "column"),
    [
        ("watch-tags --source @/utterances.parquet", "tagged", "noise"),
        ("watch-noise --source @/utterances.parquet", "counts", "n_rows"),
        ("watch-pitch --source @/utterances.parquet", "speakers", "pitch"),
        ("watch-measures --source @/utterances.parquet", "statistics", "std"),
        (
            "watch-scores --clips @/clips.parquet --scores @/clip_tracks.parquet",
            "pairs",
            "wait_seconds",
        ),
        ("watch-recordings --waves ~/waves", "totals", "seconds"),
        ("watch-generation --log @/llm_replies.parquet", "health", "n_retries"),
    ],
)
def test_streaming_outputs_are_readable_as_sources(
    command, read, put, line, table, column
):
    put("waves/7/a.wav", recording(100))
    command(f"{line} --output ~/out")
    df = read(f"out/{table}/data")
    assert "batch_id" not in df.columns and not df.dropna(subset=column).isEmpty()


@pytest.mark.parametrize(
    "line", ["describe --source x", "describe --settings ~/job.json", "nothing"]
)
def test_rejects_invalid_options(command, put, line):
    put("job.json", '{"source": "x", "output": "y", "typo": 1}')
    with pytest.raises(SystemExit):
        command(line)


def test_pipeline_rerun_detects_late_arriving_audio_file(command, read, put):
    put("lists/m.csv", 'audio,transcript\nlate.wav,"two\nlines"\n')
    for status in ("file_absent", "ok"):
        command(
            "tag-manifests --manifests ~/lists/m.csv --lexicon @/lexicon.parquet --output ~/out"
        )
        assert collect_sorted(read("out/tagged"), "text", "audio_status") == [
            ("two\nlines", status)
        ]
        put("lists/late.wav", recording(100))


def test_refresh_computes_only_new_shard_when_it_sorts_first(
    spark, command, read, put, raw, tmp_path
):
    command(f"refresh --source ~/raw --speaker-name Cy {MODEL_ARGS} --output ~/voice")
    put(
        "raw/0.parquet",
        {
            "audio": [{"bytes": recording(150), "path": "x"}],
            "text": ["ab"],
            "speaker_id": ["3"],
        },
    )
    command(f"refresh --source ~/raw --speaker-name Cy {MODEL_ARGS} --output ~/voice")
    assert collect_sorted(
        read("voice").filter("change != 'unchanged'"), "shard", "utterance_pitch_mean"
    ) == [("0.parquet", 150)]
    assert set(
        get_latest_run(spark, f"{tmp_path}/voice")
        .read_json("summary.json")["n_computed"]
        .values()
    ) == {1}


def test_corpus_update_commands(spark, tmp_path, command, read, put, raw):
    put("scores/a.parquet", {"clip_id": [0, 1], "pesq": [1.0, 2.0]})
    command("transcode --source ~/raw --output ~/plain")
    command("withdraw-speakers --folder ~/plain --speakers 1")
    command("remove-rows --folder ~/scores --where pesq=1")
    command('set-values --folder ~/scores --values {"pesq":"pesq+1"}')
    command("store-audio --source ~/plain --table ~/table")
    command("merge-set --metadata ~/scores --table ~/table --name scores --strict")
    assert collect_sorted(read("table"), "speaker_id", "scores", "pesq") == [
        ("2", "absent", None),
        ("2", "merged", 3),
    ]

    with pytest.raises(ValueError, match="clip_id"):
        updating.add_clips(spark, f"{tmp_path}/raw", f"{tmp_path}/table")
    put(
        "more/b.parquet",
        {
            "clip_id": [77],
            "audio": [{"bytes": recording(150), "path": "x"}],
            "speaker_id": ["3"],
        },
    )
    command("add-clips --source ~/more --table ~/table")
    command("rebuild-table --table ~/table --remove pesq=3")
    assert collect_sorted(read("table"), "speaker_id", "scores") == [
        ("2", "absent"),
        ("3", "absent"),
    ]


def test_add_clips_assigns_missing_ids_above_existing_max(command, read, put):
    for folder, sample_ids in {"first": ["a", "b"], "second": ["b", "c"]}.items():
        put(
            f"{folder}/0.parquet",
            {"sample_id": sample_ids, "audio": [{"bytes": b"sound", "path": "x"}] * 2},
        )
    command("store-audio --source ~/first --table ~/table[1] --key sample_id")
    command("add-clips --source ~/second --table ~/table[1]")
    assert collect_sorted(read("table[1]"), "sample_id", "clip_id") == [
        ("a", 0),
        ("b", 1),
        ("c", 3),
    ]


def test_raw_file_commands(command, read, put):
    put("waves/7/a.wav", recording(100))
    put("lists/m.csv", "audio,transcript\n7/a.wav,one two\n")
    command("take-inventory --root ~/waves --output ~/stock")
    command(
        "measure-recordings --root ~/waves --transcripts ~/lists/m.csv --output ~/measured"
    )
    command("import-manifests --manifests ~/lists --no-embed-audio --output ~/records")
    command("convert-mixed --source ~/lists --output ~/converted")
    assert collect_sorted(read("stock"), "folder", "n_wav") == [("", 1), ("7", 1)]
    assert collect_sorted(read("measured"), "path", "word_rate") == [("7/a.wav", 2)]
    assert collect_sorted(
        read("records"), "audio_path", "transcript"
    ) == collect_sorted(read("converted"), "audio", "transcript")
