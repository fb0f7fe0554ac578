"""Tests for listing, measuring and writing individual files, using synthetic data."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, when

from tests.helpers import make_encoded_wav, create_df, collect_sorted, make_wav_bytes
from vocalog.functions import wav
from vocalog.operators import audio
from vocalog.plans import inventory
from vocalog.sources import filesystem
from vocalog.sources.files import Folder
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.sink import FileWriter, write_files
from vocalog.sources.tree import list_tree

SIGNAL = np.array([0.5, 0.25, -1, -0.5, 0, 0.75])


def toy_decoder(content):
    if not content.startswith(b"TOY"):
        raise ValueError("another format")
    return wav.Sound(np.full(len(content), 0.5), 8)


def test_inventory_matches_os_walk(spark, tmp_path, output):
    root = tmp_path / "tree [1]"
    names = [
        "a.wav",
        ".hidden",
        "_x/b.WAV",
        "_x/y=1/deep é/er/c.wav",
        *(f"many/{i % 9}/{i}.wav" for i in range(50)),
    ]
    for i, name in enumerate(names):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * (i % 3))
    (root / "vacant" / "too").mkdir(parents=True)
    expected = []
    for folder, _, direct_files in os.walk(root):
        all_files = [path for path in Path(folder).rglob("*") if path.is_file()]
        sizes = [path.stat().st_size for path in all_files]
        n_wav = sum(path.suffix == ".wav" for path in all_files)
        expected.append(
            (
                folder[len(str(root)) + 1 :],
                len(direct_files),
                len(all_files),
                n_wav,
                sizes.count(0),
                sum(sizes),
            )
        )
    (root / "loop").symlink_to(root)

    assert collect_sorted(inventory.take_inventory(spark, str(root), output)) == sorted(
        expected
    )
    assert collect_sorted(get_latest_run(spark, output).report("files")) == sorted(
        (name, i % 3) for i, name in enumerate(names)
    )
    assert collect_sorted(list_tree(spark, str(root), max_depth=1).files()) == [
        ("a.wav", 0)
    ]


def test_reports_unlistable_directory(spark, tmp_path, output):
    assert collect_sorted(
        inventory.take_inventory(spark, str(tmp_path / "gone"), output)
    ) == [("", 0, 0, 0, 0, 0)]
    assert collect_sorted(
        get_latest_run(spark, output).report("unlisted_folders"), "folder"
    ) == [("",)]
    with pytest.raises(OSError, match="cannot be listed"):
        list_tree(spark, str(tmp_path / "gone")).whole()


def test_measures_recordings_in_all_encodings(spark, tmp_path, output):
    formats = {
        f"{encoding}{extensible}": (encoding, extensible)
        for encoding in wav.ENCODINGS.values()
        for extensible in (0, 1)
    }
    contents = {
        path: make_encoded_wav(SIGNAL, *fmt, rate=6, channels=2)
        for path, fmt in formats.items()
    }
    contents |= {
        "silent": make_wav_bytes([]),
        "toy": b"TOY!",
        "junk": b"junk",
        "empty": b"",
    }
    (tmp_path / "waves").mkdir()
    for path, content in contents.items():
        (tmp_path / "waves" / path).write_bytes(content)
    transcripts_df = create_df(
        spark,
        "path string, text string",
        [(path, "one two") for path in (*formats, "silent", "gone")],
    )

    metrics_df = inventory.measure_recordings(
        str(tmp_path / "waves"), transcripts_df, output, toy_decoder
    )
    expected_rms = pytest.approx(
        np.sqrt(np.mean(SIGNAL.reshape(-1, 2).mean(axis=1) ** 2))
    )
    assert collect_sorted(metrics_df) == [
        *(
            (path, encoding, 6, 2, 3, expected_rms, 0.5, 4)
            for path, (encoding, _) in sorted(formats.items())
        ),
        ("silent", "pcm16", 16000, 1, 0, None, 0, 0),
        ("toy", "decoded", 8, 1, 4, 0.5, 0.5, 0),
    ]
    run = get_latest_run(spark, output)
    assert collect_sorted(run.report("unreadable_files"), "path") == [
        ("empty",),
        ("junk",),
    ]
    assert collect_sorted(run.report("absent_files")) == [("gone",)]

    df = create_df(
        spark,
        "path string, content binary",
        [(path, contents[path]) for path in formats],
    )
    assert set(collect_sorted(df, wav.wav_layout("content"))) == {((6, 2, 3),)}
    assert collect_sorted(
        df.filter(isnotnull(wav.wav_layout("content", pcm16_only=True))), "path"
    ) == [("pcm160",)]


def test_transcodes_other_formats_to_pcm16(spark, tmp_path):
    pcm16_wav = make_wav_bytes([1, 2], channels=2)
    contents = [pcm16_wav, make_encoded_wav(SIGNAL, "pcm24"), b"TOY", b"junk", None]
    schema = "clip_id long, audio struct<bytes: binary, path: string>"
    clips_df = create_df(
        spark, schema, enumerate((content, None) for content in contents)
    )
    transcoded_df = audio.transcoded(
        clips_df, Folder.at(spark, str(tmp_path)), toy_decoder
    )
    assert collect_sorted(transcoded_df, "clip_id", "audio_status", "audio.bytes") == [
        (0, "ok", pcm16_wav),
        (1, "transcoded", make_wav_bytes(SIGNAL * 32768)),
        (2, "transcoded", make_wav_bytes([16384] * 3, 8)),
        (3, "unreadable", b"junk"),
        (4, "unreadable", None),
    ]


def test_lists_only_committed_task_attempts(spark, tmp_path):
    writer = FileWriter(
        *(
            filesystem.qualify_path(spark, str(tmp_path / name))
            for name in ("files", "listing")
        )
    )

    def generate_batches(*names, should_fail=False):
        yield pa.record_batch(
            {"_file_name": names, "_file_content": [b"abc"] * len(names), "name": names}
        )
        if should_fail:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        writer.write(generate_batches("a", "lost", should_fail=True))
    _, retry_message = (writer.write(generate_batches("a", "sub/b")) for _ in range(2))
    writer.commit([retry_message, writer.write(iter([]))])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "listing"))) == [
        ("a", 3),
        ("sub/b", 3),
    ]
    assert (tmp_path / "files" / "sub" / "b").read_bytes() == b"abc"


def test_failed_job_writes_no_listing(spark, tmp_path):
    def write(df, listing_dir):
        file_name = when(col("id") < 7, col("id").cast("string")).otherwise("../out")
        return write_files(
            df,
            file_name,
            lit(b"x"),
            str(tmp_path / "files"),
            str(tmp_path / listing_dir),
            ["id"],
        )

    with pytest.raises(PySparkException, match="leads out"):
        write(spark.range(0, 8, 1, 4), "failed")
    assert not list(tmp_path.glob("failed/*.parquet"))
    assert write(spark.range(0), "empty").isEmpty()


def test_write_files_supports_multiple_sessions_and_threads(spark, tmp_path):
    def write(listing_dir):
        return collect_sorted(
            write_files(
                spark.range(1),
                lit("a"),
                lit(b"x"),
                str(tmp_path),
                f"{tmp_path}/{listing_dir}",
                [],
            )
        )

    spark.newSession()
    with ThreadPoolExecutor() as pool:
        assert write("first") == pool.submit(write, "second").result() == [(1,)]


def test_write_files_limits_arrow_batch_bytes(spark, tmp_path):
    @arrow_udf("long")
    def get_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents))

    df = spark.range(100, 200, 1, 1).selectExpr(
        "string(id) AS name", "binary(repeat(string(id), 50000)) AS content"
    )
    files_dir = tmp_path / "files"
    listing_dir = tmp_path / "listing"
    keep_cols = [get_batch_bytes("content").alias("batch_bytes")]
    listing_rows = write_files(
        df, col("name"), col("content"), str(files_dir), str(listing_dir), keep_cols
    ).collect()
    assert (
        len(listing_rows) == 100
        and max(row.batch_bytes for row in listing_rows) < 4 * 2**20
    )
    assert all(
        (files_dir / str(i)).read_text() == str(i) * 50000 for i in range(100, 200)
    )
