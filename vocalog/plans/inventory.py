"""Inventory jobs for raw recordings: file counts per folder and audio statistics per file."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    split,
    try_divide,
    when,
    zeroifnull,
)

from vocalog.functions import paths, text, wav
from vocalog.sources.files import FileBytes
from vocalog.sources.outputs import new_run
from vocalog.sources.tree import list_tree

_BLOCK_BYTES = 4 * 2**20
_AUDIO_STATS_SCHEMA = "struct<encoding: string, sample_rate: int, channels: int, n_frames: long, rms: double>"


def take_inventory(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write and return file statistics for each `folder` under `root` ('' for the root), without opening any file.

    `n_direct` counts the files directly in the folder. `n_files`, `n_wav`, `n_empty` and `n_bytes` are recursive totals.
    Reports `files` (every file with its size) and `unlisted_folders`, whose contents are missing from the totals.
    """
    tree = list_tree(spark, root)
    files = tree.entries.filter("kind = 'file'").select("path", "size_bytes")
    size = col("size_bytes")
    metrics = {
        "n_files": count("*"),
        "n_wav": count_if(col("path").endswith(".wav")),
        "n_empty": count_if(size == 0),
        "n_bytes": F.sum(size),
    }
    direct_stats = files.groupBy(paths.parent("path").alias("path")).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    folders = (
        tree.entries.filter("kind = 'folder'")
        .select("path")
        .union(spark.range(1).select(lit("")))
    )
    depth = when(col("path") == "", 0).otherwise(F.size(split("path", "/")))
    exploded = direct_stats.unionByName(folders, True).withColumn(
        "depth", explode(sequence(lit(0), depth))
    )
    ancestors = exploded.withColumn(
        "folder", F.expr("substring_index(path, '/', depth)")
    )
    counts = ancestors.withColumn(
        "n_direct", when(col("folder") == col("path"), col("n_files"))
    )
    totals = counts.groupBy("folder").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_direct", *metrics))
    )
    with new_run(spark, output) as run:
        run.write(totals)
        run.write_report("files", files)
        run.write_report("unlisted_folders", tree.unlisted)
    return run.read()


def list_exported_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `size_bytes` and `seconds` of each file in an export folder, reading only chunk headers."""
    tree = list_tree(spark, folder, max_depth=1).whole()
    files = tree.files().withColumn("file", tree.folder.layout(col("path")))
    path = concat(lit(paths.AUDIO_FOLDER), "path")
    return files.select(
        path.alias("path"),
        "size_bytes",
        wav.duration(col("file.layout")).alias("seconds"),
    )


def measure_recordings(
    root: str, transcripts: DataFrame, output: str, decoder: wav.Decoder | None = None
) -> DataFrame:
    """Write and return the format, `duration`, `rms` level and `word_rate` of each recording under `root`.

    The format is detected from the file content. Files that are not readable as WAV fall back to `decoder`, if given,
    and get the `encoding` 'decoded'. `transcripts` holds the `text` for each `path` relative to the root; if a path has
    several, the one with the most words is used. The rate is 0 if there are no words or no duration. Reports
    `unreadable_files` and `absent_files` (transcript paths with no matching file).
    """
    spark = transcripts.sparkSession
    tree = list_tree(spark, root).whole()
    word_counts = transcripts.groupBy("path").agg(
        F.max(text.count_tokens("text")).alias("n_words")
    )
    audio_stats = tree.folder.read_each(
        col("path"), partial(_compute_audio_stats, decoder=decoder), _AUDIO_STATS_SCHEMA
    )
    recordings = (
        tree.files()
        .select("path", audio_stats.alias("recording"))
        .filter(isnotnull("recording"))
    )
    duration = wav.duration(col("recording"))
    word_rate = coalesce(try_divide("n_words", duration), lit(0.0))
    joined = recordings.join(word_counts, "path", "left")
    with new_run(spark, output) as run:
        run.write(
            joined.select(
                "path",
                "recording.*",
                duration.alias("duration"),
                word_rate.alias("word_rate"),
            )
        )
        run.write_report(
            "unreadable_files", tree.files().join(run.read(), "path", "left_anti")
        )
        run.write_report(
            "absent_files",
            word_counts.select("path").join(tree.files(), "path", "left_anti"),
        )
    return run.read()


def _compute_audio_stats(
    file: pa.NativeFile, decoder: wav.Decoder | None
) -> tuple | None:
    """Return the audio format and RMS level, or None if unreadable. WAV files are read in blocks to bound memory."""
    content = FileBytes(file)
    if layout := wav.read_layout(content):
        end = layout.data_offset + layout.n_frames * layout.frame_bytes
        block_size = math.ceil(_BLOCK_BYTES / layout.frame_bytes) * layout.frame_bytes
        offsets = range(layout.data_offset, end, block_size)
        blocks = (
            wav.decode_samples(
                content[start : min(start + block_size, end)], layout
            ).mean(axis=0)
            for start in offsets
        )
        metadata = layout.encoding, layout.sample_rate, layout.channels, layout.n_frames
    elif decoder and (audio := wav.decode(content[:], decoder)):
        blocks, metadata = [np.asarray(audio.samples, float)], (
            "decoded",
            audio.sample_rate,
            1,
            len(audio.samples),
        )
    else:
        return None
    return *metadata, (
        math.sqrt(sum(np.square(block).sum() for block in blocks) / metadata[-1])
        if metadata[-1]
        else None
    )
