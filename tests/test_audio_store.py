"""Tests for the bucketed audio table, which stores audio once and joins it with multiple metadata sets."""

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import get_file_mtimes, create_df, collect_sorted
from vocalog.plans.audio_store import add_clips, merge_set, rebuild_table, store_audio
from vocalog.plans.strict import DataValidationError
from vocalog.plans.update import withdraw_speakers
from vocalog.sources.audio_table import AudioTable, BucketSpec
from vocalog.sources.datasets import read_dataset
from vocalog.sources.files import Folder
from vocalog.sources.outputs import ConcurrentUpdateError, get_latest_run, new_run

CLIPS_SCHEMA = "clip_id long, sample_id string, source string, audio struct<bytes: binary, path: string>"


@pytest.fixture
def table(spark, output):
    audio = [(b"own", None), (None, "a.wav"), (None, "gone.wav"), None]
    clips_df = create_df(
        spark,
        CLIPS_SCHEMA,
        [(k, f"s{k}" if k else None, "web", audio[k % 4]) for k in range(40)],
    )
    store_audio(
        clips_df,
        create_df(spark, "path string, content binary", [("a.wav", b"named")]),
        output,
        clips_per_bucket=4,
    )
    return output


def test_merge_set_does_not_shuffle_or_rewrite_audio(
    spark, table, shuffle_joins, capsys
):
    original_mtimes = get_file_mtimes(f"{table}/run-000001/data")
    new_session = spark.newSession()
    merge_set(
        create_df(
            new_session, "clip_id int, stoi double", [(k, k / 100) for k in range(40)]
        ),
        table,
        "scores",
    )
    merge_set(
        create_df(new_session, "clip_id long, note string", [(1, "old")]),
        table,
        "notes",
    )
    merge_set(
        create_df(new_session, "clip_id long, note string", [(2, "new")]),
        table,
        "notes",
    )

    corpus_df = read_dataset(spark, table)
    corpus_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and not any(
        node in plan for node in ("Exchange", "Sort", "Python")
    )
    assert collect_sorted(corpus_df, "clip_id", "source", "stoi") == [
        (k, "web", k / 100) for k in range(40)
    ]
    assert collect_sorted(
        corpus_df.filter("clip_id < 4"), "clip_id", "audio.bytes", "notes", "note"
    ) == [
        (0, b"own", "absent", None),
        (1, b"named", "absent", None),
        (2, None, "merged", "new"),
        (3, None, "absent", None),
    ]
    assert (
        get_file_mtimes(f"{table}/run-000001/data") == original_mtimes
        and not spark.catalog.listTables()
    )


def test_merge_set_reports_violations_and_raises_in_strict_mode(spark, table):
    rows = [
        (0, None, 1),
        (1, "s1", 2),
        (1, "s1", 2),
        (2, "other", 3),
        (3, "s3", 4),
        (3, "s3", 5),
        (99, "s99", 6),
    ]
    scores_df = create_df(spark, "clip_id long, sample_id string, score int", rows)
    with pytest.raises(DataValidationError, match="disagree"):
        merge_set(scores_df, table, "scores", "sample_id", strict=True)
    with pytest.raises(ValueError, match="sample_id"):
        merge_set(scores_df, table, "scores")
    with pytest.raises(ValueError, match="not stored by shard"):
        withdraw_speakers(spark, table)
    assert not AudioTable.open(spark, table).sets()

    merged_df = merge_set(scores_df, table, "scores", "sample_id").filter(
        "scores != 'absent'"
    )
    expected = [
        (0, "merged", 1),
        (1, "merged", 2),
        (2, "id_mismatch", None),
        (3, "conflicting", None),
    ]
    assert collect_sorted(merged_df, "clip_id", "scores", "score") == expected
    violations_df = get_latest_run(spark, f"{table}/run-000001/sets/scores").report(
        "violations"
    )
    assert collect_sorted(violations_df) == [
        (2, "id_mismatch"),
        (3, "conflicting"),
        (99, "no_clip"),
    ]


def test_merge_set_upserts_late_metadata_and_handles_invalid_keys_and_column_collisions(
    spark, table
):
    merge_set(
        create_df(spark, "clip_id double, stoi int", [(1.0, 1), (2.0, 2), (4.5, 9)]),
        table,
        "scores",
    )
    updates_df = create_df(
        spark,
        "clip_id string, stoi int, pesq int",
        [("2", 5, 6), ("3", 7, 8), ("junk", 9, 9)],
    )
    merged_df = merge_set(updates_df, table, "scores", extend=True).filter(
        "scores != 'absent'"
    )
    assert collect_sorted(merged_df, "clip_id", "stoi", "pesq") == [
        (1, 1, None),
        (2, 5, 6),
        (3, 7, 8),
    ]
    assert collect_sorted(
        get_latest_run(spark, f"{table}/run-000001/sets/scores").report("violations")
    ) == [(None, "no_clip")]
    with pytest.raises(ValueError, match="STOI"):
        merge_set(create_df(spark, "clip_id long, STOI int", [(1, 1)]), table, "more")


def test_add_clips_preserves_bucketing_and_rebuild_preserves_metadata_sets(
    spark, table, tmp_path, shuffle_joins, capsys
):
    merge_set(
        create_df(spark, "clip_id long, stoi int", [(0, 1), (4, 2)]), table, "scores"
    )
    original_mtimes = get_file_mtimes(f"{table}/run-000001/data")
    audio_folder = Folder.at(spark, str(tmp_path))
    (tmp_path / "b.wav").write_bytes(b"file")
    incoming_rows = [(0, (b"other", None)), (40, (b"new", None)), (41, (None, "b.wav"))]
    clips_df = create_df(
        spark, "clip_id int, audio struct<bytes: binary, path: string>", incoming_rows
    )
    assert collect_sorted(add_clips(clips_df, audio_folder, table), "clip_id") == [
        (40,),
        (41,),
    ]
    assert collect_sorted(
        get_latest_run(spark, f"{table}/run-000001/additions").report("known_clips")
    ) == [(0,)]
    assert add_clips(clips_df, audio_folder, table).isEmpty()

    corpus_df = merge_set(
        create_df(spark, "clip_id long, stoi int", [(41, 3)]),
        table,
        "scores",
        extend=True,
    )
    corpus_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 1 and not any(
        node in plan for node in ("Exchange", "Sort", "Union")
    )
    expected = [(0, b"own", "web", 1), (40, b"new", None, None), (41, b"file", None, 3)]
    columns = "clip_id", "audio.bytes", "source", "stoi"
    assert [
        row for row in collect_sorted(corpus_df, *columns) if row[0] in (0, 40, 41)
    ] == expected
    assert get_file_mtimes(f"{table}/run-000001/data") == original_mtimes

    rebuild_table(spark, table, remove=col("stoi") == 2, clips_per_bucket=2)
    assert AudioTable.open(spark, table).buckets.number == max(
        21, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted(read_dataset(spark, table), *columns) == [
        row for row in collect_sorted(corpus_df, *columns) if row[0] != 4
    ]
    assert collect_sorted(
        AudioTable.open(spark, table).sets()["scores"], "clip_id"
    ) == [(0,), (41,)]


def test_invalid_interrupted_and_conflicting_writes_are_not_committed(
    spark, table, monkeypatch
):
    audio_table = AudioTable.open(spark, table)
    clips_df = create_df(spark, CLIPS_SCHEMA, [(50, "a", None, None)])
    with pytest.raises(ValueError, match="pesq"):
        add_clips(clips_df.withColumn("pesq", lit(1)), None, table)
    with pytest.raises(DataValidationError, match="key of their own"):
        add_clips(clips_df.withColumn("clip_id", lit(50.5)), None, table)
    with pytest.raises(InterruptedError), new_run(
        spark, audio_table.additions_folder
    ) as run:
        audio_table.buckets.write(run, clips_df)
        raise InterruptedError
    assert audio_table.clips().count() == 40

    def write_with_concurrent_append(buckets, run, df):
        monkeypatch.undo()
        with new_run(spark, audio_table.additions_folder) as append_run:
            audio_table.buckets.write(append_run, clips_df)
        buckets.write(run, df)

    monkeypatch.setattr(BucketSpec, "write", write_with_concurrent_append)
    with pytest.raises(ConcurrentUpdateError, match="being rebuilt"):
        rebuild_table(spark, table)
    assert read_dataset(spark, table).count() == 41


def test_store_audio_rejects_duplicate_keys(spark, output):
    with pytest.raises(DataValidationError, match="key of their own"):
        store_audio(
            create_df(spark, CLIPS_SCHEMA, [(1, "a", None, None)] * 2), None, output
        )
