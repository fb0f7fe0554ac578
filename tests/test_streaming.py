"""Tests for streaming jobs with multiple micro-batches, out-of-order files and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error, unix_seconds

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import create_df, collect_sorted, make_wav_bytes
from vocalog.queries import streams_sql
from vocalog.sources import schemas
from vocalog.sources.files import read_audio_files
from vocalog.sources.outputs import read_changes
from vocalog.sources.tables import read_settings, read_table
from vocalog.streaming import jobs
from vocalog.streaming.tables import AppendTable, KeyedTable, read_stream, run_streams

SCHEMAS = {
    "utterances": schemas.UTTERANCES,
    "clips": schemas.CLIPS,
    "clip_tracks": schemas.CLIP_SCORES,
    "audio_files": schemas.AUDIO_FILES,
    "llm_replies": schemas.REQUEST_LOG,
}


@pytest.fixture
def deliver(spark, odd, tmp_path):
    """Return a function that writes selected thirds of a table to its input directory and streams one file per batch."""

    def write_and_stream_chunks(name, *chunk_indices):
        table = pq.read_table(f"{odd}/{name}.parquet")
        input_dir = tmp_path / name
        input_dir.mkdir(exist_ok=True)
        for i in chunk_indices:
            pq.write_table(
                table[len(table) * i // 3 : len(table) * (i + 1) // 3],
                input_dir / ".draft",
            )
            (input_dir / ".draft").rename(input_dir / f"{i}.parquet")
        return read_stream(spark, str(input_dir), SCHEMAS[name], files_per_batch=1)

    return write_and_stream_chunks


@pytest.fixture
def scheme(spark, odd):
    return read_settings(spark, odd).scheme("v2")


@pytest.mark.parametrize(
    ("job", "source", "needs_scheme", "sql"),
    [
        pytest.param(
            jobs.tag_utterances,
            "utterances",
            True,
            streams_sql.TAGGED_COMPLETE_ROWS,
            id="tags",
        ),
        pytest.param(
            jobs.count_noise_labels,
            "utterances",
            True,
            streams_sql.HOURLY_NOISE_COUNTS,
            id="counts",
        ),
        pytest.param(
            jobs.track_speaker_pitch,
            "utterances",
            True,
            streams_sql.CURRENT_SPEAKER_PITCH,
            id="pitch",
        ),
        pytest.param(
            jobs.track_measures,
            "utterances",
            False,
            streams_sql.MEASURE_STATISTICS,
            id="measures",
        ),
        pytest.param(
            jobs.ingest_recordings,
            "audio_files",
            False,
            streams_sql.SPEAKER_TOTALS,
            id="recordings",
        ),
        pytest.param(
            jobs.watch_generation,
            "llm_replies",
            False,
            streams_sql.GENERATION_HEALTH,
            id="health",
        ),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    deliver, odd, scheme, output, job, source, needs_scheme, sql
):
    for chunk_indices in ([2], [0, 1]):
        result = job(deliver(source, *chunk_indices), *[scheme] * needs_scheme, output)
    expected = run_sql(odd, sql)
    assert_tables_equal(result.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("clips_first", "max_disorder"), [(True, None), (False, "30 days")]
)
def test_stream_stream_join_handles_either_arrival_order(
    deliver, odd, output, clips_first, max_disorder
):
    for send_clips in (clips_first, not clips_first):
        clips = deliver("clips", *[2, 1, 0] * send_clips)
        scores = deliver("clip_tracks", *[0, 1, 2] * (not send_clips))
        joined_df = jobs.join_clips_with_scores(
            clips, scores, output, max_disorder=max_disorder
        )
    expected = run_sql(odd, streams_sql.SCORED_CLIPS)
    assert_tables_equal(joined_df.select(*expected.column_names), expected)
    assert set(clips.columns) - set(joined_df.columns) == {"audio", "received_at"}


def test_dropped_and_late_rows_are_written_to_side_outputs(
    spark, deliver, odd, scheme, output
):
    stream = deliver("utterances", 0, 1, 2)
    batch_df = read_table(spark, odd, "utterances")
    tagged_df = jobs.tag_utterances(stream, scheme, output)
    jobs.count_noise_labels(stream, scheme, output)
    late_df = batch_df.filter(
        "unix_micros(received_at) - unix_micros(annotated_at) > 7200000000"
    )
    assert (
        tagged_df.count() + spark.read.parquet(f"{output}/dropped/data").count()
        == batch_df.count()
    )
    assert_tables_equal(spark.read.parquet(f"{output}/late/data"), late_df.toArrow())


def test_keyed_table_reads_only_latest_epoch(spark, deliver, odd, output):
    counts = KeyedTable(
        deliver("utterances", 0, 1, 2).groupBy("shard").count(),
        output,
        ["shard"],
        batches_per_epoch=2,
    )
    run_streams([counts])
    assert {path.split("/")[-2] for path in counts.read().inputFiles()} == {"epoch-2"}
    assert collect_sorted(counts.read()) == collect_sorted(
        read_table(spark, odd, "utterances").groupBy("shard").count()
    )


@pytest.mark.parametrize("epoch", [1, 50])
def test_replaying_uncommitted_batch_is_idempotent(deliver, output, epoch):
    stream = deliver("utterances", 0, 1)
    counts = stream.groupBy("corpus").count()
    tables = [
        AppendTable(stream, f"{output}/rows"),
        KeyedTable(counts, f"{output}/counts", ["corpus"], epoch),
    ]
    run_streams(tables)
    before_replay = [table.read().toArrow() for table in tables]
    for table in tables:
        for commit_file in Path(table.folder, "progress", "commits").glob("*1*"):
            commit_file.unlink()
    run_streams(tables)
    for table, expected in zip(tables, before_replay):
        assert_tables_equal(table.read(), expected)


def test_stream_failure_stops_other_streams(spark, deliver, output):
    stream = deliver("utterances", 0)
    failing_stream = stream.withColumn("text", raise_error("broke off").cast("string"))
    with pytest.raises(StreamingQueryException, match="broke off"):
        run_streams(
            [
                AppendTable(stream, f"{output}/a"),
                AppendTable(failing_stream, f"{output}/b"),
            ],
            every="1 second",
        )
    assert not spark.streams.active


def test_ingests_recordings_from_audio_folder(spark, tmp_path, output):
    (tmp_path / "waves" / "07").mkdir(parents=True)
    for name, content in [
        ("a.wav", make_wav_bytes([0] * 8000)),
        ("b.wav", b"made-up junk"),
    ]:
        (tmp_path / "waves" / "07" / name).write_bytes(content)
        audio_stream = read_audio_files(spark, str(tmp_path / "waves"), stream=True)
        totals = jobs.ingest_recordings(audio_stream, output, folder="")
    assert collect_sorted(totals.drop("last_modified")) == [("07", 1, 1, 0.5)]
    stored_df = spark.read.parquet(f"{output}/recordings/data")
    assert collect_sorted(stored_df, "status", "audio.path") == [
        ("readable", "07/a.wav"),
        ("unreadable", "07/b.wav"),
    ]


def test_running_job_processes_new_files(spark, deliver, odd, output):
    expected = run_sql(odd, streams_sql.SPEAKER_TOTALS)
    n_files = sum(
        row["n_readable"] + row["n_unreadable"] for row in expected.to_pylist()
    )

    def wait_for_file_count(min_count):
        for _ in range(240):
            if any(Path(output, "totals", "data").glob("part-*")):
                totals = read_changes(spark, f"{output}/totals/data").collect()
                if (
                    sum(row.n_readable + row.n_unreadable for row in totals)
                    >= min_count
                ):
                    return
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.ingest_recordings, deliver("audio_files", 2), output, every="1 second"
        )
        try:
            wait_for_file_count(1)
            deliver("audio_files", 0, 1)
            wait_for_file_count(n_files)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_tables_equal(future.result(), expected)


def test_closed_hourly_windows_are_emitted_once_and_evicted_from_state(spark, tmp_path):
    schema = "annotated_at timestamp, received_at timestamp, corpus string, snr double, c50 double, speech_duration int"
    start = datetime(2025, 3, 1, tzinfo=UTC)
    output = str(tmp_path / "hours")

    def run_batch(*minute_offsets, snr=1.0):
        """Append rows at (annotated, received) minute offsets and restart the job. Return all totals and open windows."""
        rows = [
            (
                *(start + timedelta(minutes=offset) for offset in offsets),
                "a",
                snr,
                1.0,
                2,
            )
            for offsets in minute_offsets
        ]
        create_df(spark, schema, rows).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        totals = jobs.aggregate_hourly_totals(
            read_stream(spark, str(tmp_path / "inbox"), schema), output, wait_hours=1
        )
        state = spark.read.format("statestore").load(f"{output}/totals/progress")

        def to_hour_offset(column):
            return (unix_seconds(column) - start.timestamp()) / 3600

        metric_columns = "n_rows", "n_incomplete", "speech_seconds", "n_late"
        return collect_sorted(
            totals, to_hour_offset("hour_start"), *metric_columns
        ), collect_sorted(state, to_hour_offset("key.window.start"))

    assert run_batch((10, 20), (500, 30), (59, 119), snr=None) == ([], [(0,), (1,)])
    assert run_batch((0, 119), (59, 120), (70, 120)) == (
        [(0, 4, 3, 8, 0)],
        [(1,), (2,)],
    )
    assert run_batch((-900, 121), (600, 600)) == (
        [(0, 4, 3, 8, 0), (1, 1, 0, 2, 0), (2, 0, 0, 0, 2)],
        [(10,)],
    )
