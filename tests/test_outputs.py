"""Tests for job outputs, reports, input validation and rerun behaviour."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import create_df, settings, collect_sorted
from vocalog import session
from vocalog.functions import wav
from vocalog.measures import BASIC_MEASURES, NOISE, REVERBERATION, BinningScheme
from vocalog.operators import side_files, tagging
from vocalog.operators.columns import UnionSource, union_sources
from vocalog.operators.generation import GenerationConfig
from vocalog.operators.prompts import PromptSettings
from vocalog.operators.side_files import filter_by_folder
from vocalog.plans import (
    annotate,
    clean,
    combine,
    describe,
    export,
    ingest,
    recipes,
    stages,
    tag,
)
from vocalog.plans.strict import DataValidationError
from vocalog.queries import annotation_sql, combining_sql
from vocalog.sources.datasets import read_dataset
from vocalog.sources.outputs import list_complete_runs, get_latest_run, new_run
from vocalog.sources.shards import ShardFolder
from vocalog.sources.tables import read_settings, read_table

EXCLUDED_METADATA_COLUMNS = ["shard", "row_no", "pitch", "periodicity", "snr", "c50"]


@pytest.fixture
def table(spark, odd):
    return lambda name: read_table(spark, odd, name)


@pytest.fixture
def run(spark, output):
    return lambda: get_latest_run(spark, output)


def folders(run, pattern="*=*"):
    return sorted(
        str(path.relative_to(f"{run.path}/data"))
        for path in Path(run.path, "data").glob(pattern)
    )


def test_readers_see_the_latest_complete_run(spark, output, run):
    df = create_df(spark, "split string, n int", [("007", 1), ("", 2), ("a/b=c", 3)])
    for version_df in (df.limit(0), df):
        with new_run(spark, output) as current_run:
            current_run.write(version_df, by=["split"])
    with pytest.raises(KeyError), new_run(spark, output) as failed_run:
        failed_run.write(df.limit(1))
        raise KeyError
    assert collect_sorted(run().read()) == collect_sorted(df)
    assert list_complete_runs(spark, output)[0].read().dtypes == df.dtypes


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_speaker_tables(table, output, run):
    files = table("audio_files")
    lines = filter_by_folder(table("text_lines"), "transcripts/")
    written = ingest.build_speaker_tables(files, lines, output)
    assert folders(run()) == [
        "speaker_id=000",
        "speaker_id=001",
        "speaker_id=5",
        "speaker_id=é 5",
    ]
    assert set(collect_sorted(written, "audio.path", "audio.bytes")) <= set(
        collect_sorted(files, "path", "content")
    )
    assert collect_sorted(run().report("malformed_lines"), "line") == [
        ("r1",),
        ("r1\ttabbed",),
    ]
    assert run().report("unreadable_recordings").count() == 8

    ingest.build_speaker_tables(filter_by_folder(files, "waves/5/"), lines, output)
    assert folders(run()) == ["speaker_id=5"]


def test_manifest_reports(table, output, run):
    ingest.import_manifests(
        filter_by_folder(table("text_lines"), "manifests/"),
        table("audio_files"),
        output,
    )
    assert folders(run()) == ["split=train"]
    assert collect_sorted(run().report("rejected_lines"), "line") == [
        ('"a"b,c',),
        ('a,"open',),
        ("a,b,c",),
    ]
    assert collect_sorted(run().report("dead_paths"), "line_no") == [
        (6,),
        (7,),
        (8,),
        (9,),
        (10,),
    ]


def test_exported_files_match_rows_and_rerun_has_no_stale_files(table, output, run):
    for clips in (table("clips"), table("clips").filter("clip_id < 9")):
        exported = export.export_audio(clips, table("audio_files"), output)
        on_disk = {
            f"audio_outputs/{path.name}": hashlib.sha256(path.read_bytes()).hexdigest()
            for path in Path(run().path, "audio_outputs").iterdir()
        }
        assert on_disk == dict(
            collect_sorted(exported.filter("source != 'none'"), "file_name", "sha256")
        )
        assert run().report("rows_without_audio").count() == clips.count() - len(
            on_disk
        )
        assert exported.columns[0] == "file_name"
        assert_tables_equal(exported.select(*clips.columns), clips.toArrow())
    assert run().read_json("summary.json") == {
        "folder": run().path,
        "superseded_runs": [f"{output}/run-000001"],
    }


def test_export_rejects_path_traversal(table, output):
    with pytest.raises(PySparkException, match="leads out"):
        export.export_audio(
            table("clips").withColumn("shard", lit("../../x.parquet")),
            table("audio_files"),
            output,
        )


def test_preview_files(table, output, run):
    preview = export.export_preview(
        table("clips"), table("audio_files"), output, n_rows=3
    ).collect()
    on_disk = {
        (f"{p.parent.name}.parquet", p.name, p.stat().st_size)
        for p in Path(run().path).glob("preview/*/*")
    }
    assert len(preview) == 12
    assert on_disk == {
        (row.shard, row.file_name, row.n_bytes) for row in preview if row.written
    }


def test_vocals_are_written_as_audio(table, output, run):
    vocals_by_clip = dict(
        collect_sorted(
            export.split_vocals(table("stem_tracks"), output), "clip_id", "vocals"
        )
    )
    for clip_id, content in collect_sorted(run().read(), "clip_id", "vocals.bytes"):
        assert wav.decode(content).samples == pytest.approx(
            np.array(vocals_by_clip.pop(clip_id)), abs=1 / 32768
        )
    assert not vocals_by_clip
    assert collect_sorted(run().report("incomplete_clips")) == [(3, 7)]


def test_annotation_renames_columns_drops_audio_and_can_skip_quality(
    table, output, run
):
    clips = table("clips").withColumnRenamed("audio", "sound")
    tracks = table("clip_tracks").drop("stoi", "sdr", "pesq")
    inputs = (clips, tracks, table("voice_segments"), table("lexicon"), output)
    with pytest.raises(ValueError, match=r"\['audio', 'text'\]"):
        annotate.annotate_corpus(*inputs)
    annotate.annotate_corpus(
        *inputs,
        by="split",
        audio_column="sound",
        text_column="transcription",
        with_quality=False,
    )
    assert folders(run()) == ["split=dev", "split=train"]
    assert set(clips.columns) - set(run().read().columns) == {"sound", "transcription"}
    assert not {"audio", "pesq"} & set(run().read().columns)


def test_in_place_relabelling_is_idempotent(spark, table, odd, output, run):
    with new_run(spark, output) as initial_run:
        initial_run.write(table("utterances"), by=["shard"])
    snapshots = []
    for _ in range(2):
        annotate.relabel_word_rate(spark, output, table("wav_listing"))
        skip_reasons = dict(collect_sorted(run().report("skipped_shards")))
        assert skip_reasons == {
            "nameless.parquet": "file_name",
            "no text.parquet": "text",
        }
        snapshots.append(
            collect_sorted(
                ShardFolder.open(spark, output).files, "shard", "version", "path"
            )
        )
    assert snapshots[0] == snapshots[1]
    assert all(
        path.startswith("run-000001/") == (shard in skip_reasons)
        for shard, _, path in snapshots[0]
    )
    skipped = table("utterances").filter(
        "shard IN ('nameless.parquet', 'no text.parquet')"
    )
    current = read_dataset(spark, output)
    without_rate = current.filter("computed_rate IS NULL").select(*skipped.columns)
    assert_tables_equal(
        without_rate.withColumn("speaking_rate", col("speaking_rate").cast("double")),
        skipped.toArrow(),
    )
    with_rate = current.dropna(subset="computed_rate").select(
        "utt_id", "shard", "computed_rate", "speaking_rate"
    )
    assert_tables_equal(with_rate, run_sql(odd, annotation_sql.WORD_RATE_CLASSES))
    assert set(collect_sorted(run().report("audio_problems"), "audio_problem")) == {
        ("absent",),
        ("unreadable",),
    }


def test_drop_incomplete_row_counts_reconcile(table, output, run):
    df = table("utterances")
    cleaned = clean.drop_incomplete(df, output, ["snr", "gender"])
    assert_tables_equal(run().read(), df.dropna(subset=["snr", "gender"]).toArrow())
    assert run().report("dropped_rows").count() == df.count() - cleaned.count()
    totals = (
        run()
        .report("missing_values")
        .filter("column_name = 'gender'")
        .groupBy()
        .sum("n_null", "n_missing_after")
    )
    assert tuple(totals.first()) == (df.filter("gender IS NULL").count(), 0)


def test_list_orphans_reports_count_and_rejects_ignore_corrupt_files(
    spark, table, output, run
):
    orphans = clean.list_orphans(table("utterances"), table("wav_listing"), output)
    assert run().read_json("summary.json")["n_files"] == orphans.count()
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}), pytest.raises(
        ValueError
    ):
        clean.list_orphans(table("utterances"), table("wav_listing"), output)


def test_bad_sample_reports(spark, table, output, run):
    data = [
        (0, "train", "08097", "bad1"),
        (1, "train", "1", "bad1"),
        (2, "train", None, None),
        (3, "dev", "1", "s2"),
    ]
    data = create_df(
        spark, "utt_id long, split string, speaker_id string, sample_id string", data
    )
    clean.remove_bad_samples(
        data, filter_by_folder(table("text_lines"), "lists/"), output
    )
    assert collect_sorted(run().read(), "utt_id") == [(2,), (3,)]
    assert collect_sorted(run().report("row_counts")) == [
        ("dev", 1, 1, 1),
        ("train", 3, 2, 1),
    ]
    assert run().read_json("summary.json") == {"n_bad_ids": 3}


def test_strict_column_check_reports_missing_columns(table):
    clean.check_prompt_inputs(
        table("utterances").filter("shard = 'big.parquet'"), strict=True
    )
    with pytest.raises(DataValidationError, match="gender,si_sdr"):
        clean.check_prompt_inputs(
            table("utterances").drop("si_sdr", "gender"), ["new"], strict=True
        )


def test_attach_file_names_in_place_preserves_rows(spark, output, run):
    file_names = create_df(
        spark,
        "shard string, row_no int, file_name string",
        [("a", 0, "x"), ("a", 1, "y"), ("b", 0, "z")],
    )
    with new_run(spark, output) as previous_run:
        previous_run.write(
            create_df(
                spark, "shard string, row_no int, n int", [("a", 0, 5), ("c", 0, 6)]
            ),
            by=["shard"],
        )
    combine.attach_file_names(file_names, previous_run.read(), output)
    assert collect_sorted(run().read()) == [
        (None, "c", 0, 6),
        ("x", "a", 0, 5),
        ("y", "a", 1, None),
    ]
    assert collect_sorted(run().report("absent_shards")) == [("b",)]


def test_strict_merge_fails_before_writing(table, output, run):
    clips = table("clips")
    tracks = table("clip_tracks")
    for metadata, message in [
        (tracks, "disagree"),
        (tracks.filter("clip_id % 4 != 3"), "Splits have no metadata"),
    ]:
        with pytest.raises(DataValidationError, match=message):
            combine.merge_with_metadata(
                clips, metadata, output, drop=EXCLUDED_METADATA_COLUMNS, strict=True
            )
    with pytest.raises(ValueError, match="row_no"):
        combine.merge_with_metadata(clips, tracks, output)
    assert not Path(output).exists()
    merged = combine.merge_with_metadata(
        clips, tracks, output, drop=EXCLUDED_METADATA_COLUMNS
    )
    assert "audio" in merged.columns and "pitch" not in merged.columns
    assert (
        merged.count()
        + run().report("violations").filter("problem != 'no_clip'").count()
        == clips.count()
    )


def test_strict_roster_validation(table, output):
    clips, lines = table("clips"), table("text_lines")
    pipe_args = (
        filter_by_folder(lines, "rosters_piped/"),
        side_files.PIPE_DELIMITED_ROSTER,
        output,
    )
    tab_args = (
        filter_by_folder(lines, "rosters_tabbed/"),
        side_files.TAB_DELIMITED_ROSTER,
        output,
    )
    matched_clips = clips.filter("speaker_id = '001'")
    assert set(
        collect_sorted(
            combine.add_gender(matched_clips, *pipe_args, strict=True), "gender"
        )
    ) == {("male",)}
    with pytest.raises(DataValidationError, match="not listed"):
        combine.add_gender(clips, *pipe_args, strict=True)
    with pytest.raises(DataValidationError, match="bad lines"):
        combine.add_gender(matched_clips, *tab_args, strict=True)


def test_shard_name_collisions_do_not_merge_rows(table, output, run):
    combine.rename_speaker_shards(
        table("utterances").filter("corpus = 'studiovoices'"), output
    )
    assert dict(collect_sorted(run().read().groupBy("shard").count())) == {
        "007_Zoë Lee.parquet": 9,
        "Zoë Lee_voice_007.parquet": 4,
        "9_Al.parquet": 4,
        "8_[noise].parquet": 6,
        "plain.parquet": 2,
    }


def test_union_rejects_rename_of_missing_column(table):
    with pytest.raises(ValueError, match="sentence"):
        union_sources([UnionSource("clips", table("clips"), {"sentence": "text"})])


def test_upsert_handles_out_of_order_duplicate_and_failed_batches(
    spark, table, odd, output, run
):
    df = table("utterances")
    for batch_id in (2, 0):
        combine.upsert_annotations(df.filter(col("row_no") % 3 == batch_id), output)
    before = combine.read_latest_annotations(spark, output).toArrow()
    with pytest.raises(PySparkException, match="broke off"):
        combine.upsert_annotations(
            df.withColumn("text", raise_error("broke off").cast("string")), output
        )
    assert_tables_equal(combine.read_latest_annotations(spark, output), before)

    for _ in range(2):
        combine.upsert_annotations(df.filter("row_no % 3 = 1"), output)
    assert run().read().isEmpty()
    assert (
        run().report("rows_without_id").count()
        == df.filter("row_no % 3 = 1 AND sample_id IS NULL").count()
    )
    expected = run_sql(odd, combining_sql.CURRENT_ANNOTATIONS)
    assert_tables_equal(
        combine.read_latest_annotations(spark, output).select(*expected.column_names),
        expected,
    )


def test_latest_annotations_skip_runs_before_last_snapshot(spark, table, odd, output):
    for batch_id in range(5):
        combine.upsert_annotations(
            table("utterances").filter(f"row_no % 5 = {batch_id}"),
            output,
            deliveries_per_snapshot=3,
        )
    current = combine.read_latest_annotations(spark, output)
    expected = run_sql(odd, combining_sql.CURRENT_ANNOTATIONS)
    assert {path.split("/")[-3] for path in current.inputFiles()} == {
        "run-000004",
        "run-000005",
    }
    assert_tables_equal(current.select(*expected.column_names), expected)


def test_corpora_share_bins_but_keep_their_own_columns(spark, table, output):
    df = table("utterances")
    corpora = [
        df.filter("corpus = 'books'").drop("text"),
        df.filter("corpus != 'books'"),
    ]
    outputs = [f"{output}/books", f"{output}/others"]
    with pytest.raises(ValueError, match="as many outputs"):
        tag.tag_corpora(corpora, outputs[:1], BinningScheme())
    tag.tag_corpora(corpora, outputs, BinningScheme(), "train")
    books_run, others_run = (
        get_latest_run(spark, output_dir) for output_dir in outputs
    )
    expected_df = tagging.tag(
        df, BinningScheme(edges=books_run.read_json("edges.json"))
    )
    expected_edges = tagging.fit_scheme(df, BinningScheme(), "train").scheme.edges
    assert books_run.read_json("edges.json")["noise"] == pytest.approx(
        expected_edges["noise"]
    )
    assert_tables_equal(
        books_run.read(), expected_df.filter("corpus = 'books'").drop("text").toArrow()
    )
    assert_tables_equal(
        others_run.read(), expected_df.filter("corpus != 'books'").toArrow()
    )


def test_only_missing_edges_are_fitted(table, output, run):
    saved_edges = {"noise": list(range(8))}
    tag.tag_table(
        table("utterances"),
        BinningScheme(edges=saved_edges).only(NOISE, REVERBERATION),
        output,
    )
    edges = run().read_json("edges.json")
    assert (
        edges.keys() == {"noise", "reverberation"}
        and edges["noise"] == saved_edges["noise"]
    )
    assert len(folders(run())) == 12
    with pytest.raises(ValueError, match="Saved edges"):
        tag.fit_edges(table("utterances"), BinningScheme(edges=saved_edges), output)


@pytest.mark.parametrize(
    ("values", "tolerance", "span"),
    [
        ([0.1] * 30, 3.5, (0, 1)),
        ([7.0] * 3, None, (6.5, 7.5)),
        ([None], None, (0, 1)),
        ([1.0, 3.0], 1.0, (0, 1)),
    ],
)
def test_edges_when_filtered_values_are_empty_or_constant(
    spark, values, tolerance, span
):
    scheme = BinningScheme().only(NOISE).with_tolerances(noise=tolerance)
    fit = tagging.fit_scheme(create_df(spark, "snr double", zip(values)), scheme)
    assert fit.scheme.edges["noise"] == np.linspace(*span, 8).tolist()


def test_tagging_fails_when_no_value_exceeds_lower_bound(spark):
    with pytest.raises(PySparkException, match="above the lower bound"):
        tagging.tag(
            create_df(spark, "snr double", [(1.0,), (20.0,)]),
            BinningScheme().only(NOISE).with_lower_bounds(noise=20),
        )


def test_edges_are_saved_per_shard(table, output, run):
    tag.tag_each_shard(table("utterances"), BinningScheme(), output)
    saved_edges = dict(
        collect_sorted(
            run().read("edges").filter("shard = 'big.parquet'"), "feature", "edges"
        )
    )
    shard_df = (
        table("utterances")
        .filter("shard = 'big.parquet'")
        .withColumn("utt_id", col("row_no"))
    )
    expected_edges = tagging.fit_scheme(shard_df, BinningScheme()).scheme.edges
    assert saved_edges == {
        feature: pytest.approx(edges) for feature, edges in expected_edges.items()
    }


def test_incremental_retagging_matches_full_run(table, output, run):
    df = table("utterances")
    scheme = BinningScheme().only(*BASIC_MEASURES)
    tag.add_and_retag(df.filter("corpus != 'books'"), scheme, output)
    assert not tag.add_and_retag(
        df.filter("corpus IN ('books', 'talk')"), scheme, output
    ).isEmpty()
    assert_tables_equal(
        run().read().drop(tag.NUMERIC_RATE_COLUMN), tagging.tag(df, scheme).toArrow()
    )


def test_retagging_skips_only_existing_rows(table, output, run):
    initial_df = table("utterances").filter("shard = 'big.parquet'")
    scheme = BinningScheme().only(*BASIC_MEASURES)
    same_id_dfs = initial_df.withColumn("corpus", lit("other")), initial_df.withColumn(
        "snr", lit(-1.25)
    )
    for df in (initial_df, initial_df.union(same_id_dfs[0]).union(same_id_dfs[1])):
        tag.add_and_retag(df, scheme, output)
    assert (
        run().read().count()
        == 3 * initial_df.count()
        == 3 * run().report("skipped_rows").count()
    )


def test_descriptions_are_partitioned_by_speaker(spark, table, odd, output, run):
    df = tagging.tag(
        table("utterances").filter("corpus = 'studiovoices'"),
        read_settings(spark, odd).scheme("v2"),
    )
    describe.describe_speaker_shards(df, PromptSettings(), output)
    assert folders(run(), "*=*/*=*") == [
        "folder=007_Zoë Lee/split=train",
        "folder=8_%5Bnoise%5D/split=train",
    ]
    assert run().report("misnamed_shards").count() == 3


def test_failed_rows_are_reported(table, output, run):
    collected = describe.collect_answers(
        table("utterances"), table("llm_replies"), output
    )
    assert set(table("utterances").columns) < set(collected.columns)
    assert (
        collect_sorted(run().report("failed_rows"), "utt_id")
        == collect_sorted(collected.filter("state = 'failed'"), "utt_id")
        != []
    )


def test_pipeline_reruns_only_failed_or_stale_stages(spark, table, odd, output):
    inputs = [
        table(name)
        for name in ("lexicon", "audio_files", "clip_tracks", "voice_segments")
    ]
    annotation_inputs = recipes.AnnotationInputs(*inputs, text_column="transcription")
    scheme = read_settings(spark, odd).scheme("v2")

    def run_pipeline(name, clips, **options):
        prompt_settings = PromptSettings(single_speaker=True, speaker_name=name)
        return recipes.describe_voice(
            clips, annotation_inputs, scheme, prompt_settings, output, **options
        )

    def count_runs_per_stage():
        stage_names = "exported", "annotated", "cleaned", "tagged", "described"
        return [
            len(list_complete_runs(spark, f"{output}/{name}")) for name in stage_names
        ]

    clip_subset = table("clips").filter("clip_id < 9")
    with pytest.raises(PySparkException, match="generator failed"):
        run_pipeline(
            "Ada",
            clip_subset,
            writer=GenerationConfig(lambda: lambda requests: [], "mute", attempts=1),
        )
    for name in ("Ada", "Bob", "Bob"):
        texts = collect_sorted(
            run_pipeline(name, clip_subset).dropna(subset="text_description"),
            "text_description",
        )
        assert texts and all(text.startswith(name) for (text,) in texts)
    assert count_runs_per_stage() == [1, 1, 1, 1, 2]

    described = run_pipeline("Bob", table("clips"))
    assert count_runs_per_stage() == [2, 2, 2, 2, 3]
    dropped = get_latest_run(spark, f"{output}/cleaned").report("dropped_rows")
    assert "file_name" in dropped.columns
    assert (
        len(set(collect_sorted(described, "clip_id")))
        == described.count()
        == table("clips").count() - dropped.count()
    )


def test_stage_reruns_when_only_audio_changes(spark, tmp_path, output):
    def write_copy(df, output_dir):
        with new_run(spark, output_dir) as run:
            run.write(df)

    for content in (b"old", b"newer"):
        pq.write_table(
            pa.table({"clip_id": [1], "audio": [content]}), tmp_path / "a [1]%.parquet"
        )
        clips = read_dataset(spark, str(tmp_path), "utt_id")
        assert (
            stages.run_stages(clips, [stages.Stage("copied", write_copy)], output)
            .first()
            .audio
            == content
        )


def test_audio_merge_rejects_mismatched_sample_ids(spark, table, output, monkeypatch):
    described = table("clips").drop("audio").withColumn("sample_id", lit("changed"))
    monkeypatch.setattr(
        recipes,
        "run_stages",
        lambda clips, pipeline, output_dir: pipeline[-1].run(described, output_dir),
    )
    annotation_inputs = recipes.AnnotationInputs(
        table("lexicon"), tracks=table("clip_tracks")
    )
    with pytest.raises(DataValidationError, match="id_differs"):
        recipes.describe_corpora(
            table("clips"),
            None,
            annotation_inputs,
            BinningScheme(),
            PromptSettings(),
            output,
        )
