"""Shared helpers for building and reading test data."""

import io
import struct
import uuid
import wave
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import udf

from vocalog.session import create_small_dataframe


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def task_counts(spark):
    """Yield a list that is populated on exit with the completed task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    counts.extend(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def with_read_counter(df, column):
    """Return a DataFrame with the same rows and an accumulator that counts evaluations of `column`."""
    n_reads = df.sparkSession.sparkContext.accumulator(0)

    @udf(df.schema[column].dataType)
    def count_read(value):
        n_reads.add(1)
        return value

    return df.withColumn(column, count_read.asNondeterministic()(column)), n_reads


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    return create_small_dataframe(spark, schema, rows)


def collect_sorted(df, *columns):
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(spark, schema, rows, expression):
    return [
        value
        for (value,) in create_df(spark, schema, rows).select(expression).collect()
    ]


def records(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def make_wav_bytes(pcm, rate=16000, channels=1, bits=16, encoding=1, before_data=b""):
    data = np.asarray(pcm, "<i2").tobytes()
    fmt = struct.pack(
        "<HHIIHH", encoding, channels, rate, rate * channels * 2, channels * 2, bits
    )
    body = (
        b"WAVEfmt "
        + struct.pack("<I", 16)
        + fmt
        + before_data
        + b"data"
        + struct.pack("<I", len(data))
        + data
    )
    return b"RIFF" + struct.pack("<I", len(body)) + body


def make_encoded_wav(signal, encoding, extensible=False, rate=16000, channels=1):
    """Encode a signal between -1 and 1 as WAV (e.g. 'pcm24', 'float32'), with a typical LIST chunk before the data."""
    format_tag, bits = (
        (3, int(encoding[5:]))
        if encoding.startswith("float")
        else (1, int(encoding[3:]))
    )
    sample_width = bits // 8
    if format_tag == 3:
        data = np.asarray(signal, f"<f{sample_width}").tobytes()
    else:
        samples = (int(x * 2 ** (bits - 1)) + 128 * (bits == 8) for x in signal)
        data = b"".join(
            sample.to_bytes(sample_width, "little", signed=bits > 8)
            for sample in samples
        )
    fmt_fields = (
        channels,
        rate,
        rate * channels * sample_width,
        channels * sample_width,
        bits,
    )
    fmt = struct.pack("<HHIIHH", 0xFFFE if extensible else format_tag, *fmt_fields)
    fmt += struct.pack("<HHIH14x", 22, bits, 0, format_tag) * extensible
    chunks = [(b"fmt ", fmt), (b"LIST", b"INFOa"), (b"data", data)]
    body = b"".join(
        tag + struct.pack("<I", len(chunk)) + chunk + b"\0" * (len(chunk) % 2)
        for tag, chunk in chunks
    )
    return b"RIFF" + struct.pack("<I", len(body) + 4) + b"WAVE" + body


def get_file_mtimes(directory):
    """Return the modification time of every file under `directory`, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_sine_wave(frequency_hz, seconds, rate=16000, amplitude=8000):
    return amplitude * np.sin(
        2 * np.pi * frequency_hz * np.arange(round(seconds * rate)) / rate
    )


def decode_mono_signals(tables_dir):
    """Return the sample rate and mono signal of each readable clip, decoded with the standard library."""
    content_by_path = {
        row["path"]: row["content"] for row in records(tables_dir, "audio_files")
    }
    signals = {}
    for clip in records(tables_dir, "clips"):
        audio = clip["audio"] or {}
        payload = (
            audio["bytes"]
            if audio.get("bytes") is not None
            else content_by_path.get(audio.get("path"))
        )
        try:
            with wave.open(io.BytesIO(payload or b"")) as reader:
                channels, sample_width, rate, n_frames = reader.getparams()[:4]
                data = reader.readframes(n_frames)
        except (wave.Error, EOFError):
            continue
        if sample_width == 2 and rate > 0 and len(data) == 2 * channels * n_frames:
            signals[clip["clip_id"]] = (
                rate,
                np.frombuffer(data, "<i2").reshape(-1, channels).mean(axis=1) / 32768,
            )
    return signals
