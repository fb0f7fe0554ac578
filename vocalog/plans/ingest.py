"""Jobs that ingest corpora from individual audio files, manifests and other file formats."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
)

from vocalog.functions import paths
from vocalog.operators import side_files
from vocalog.operators.audio import AudioSource, fetch_payloads, parse_supported_layout
from vocalog.operators.layout import rebalance_if_scattered, sort_for_write
from vocalog.plans.strict import raise_on_violations
from vocalog.session import stage
from vocalog.sources import arrow, datasets
from vocalog.sources.files import Folder
from vocalog.sources.mixed import read_mixed_shards
from vocalog.sources.outputs import new_run
from vocalog.sources.records import PIECE_BYTES

logger = logging.getLogger(__name__)

_POSITION_COLUMNS = ("shard", "record_no")


def build_speaker_tables(
    files: DataFrame,
    transcript_lines: DataFrame,
    output: str,
    folder: str = "waves/",
    root: Folder | None = None,
) -> DataFrame:
    """Write one table per speaker from the WAV files under `<folder><speaker>/` and their transcripts.

    Reports `malformed_lines` and `unreadable_recordings`. The audio is read once. If `files` lists files
    stored under `root`, their content is loaded only after the paths have been joined and repartitioned.
    """
    recordings = files.withColumn(
        "speaker_id", paths.extract_speaker_from_path(col("path"), folder)
    )
    recordings = recordings.filter(
        col("path").startswith(folder) & isnotnull("speaker_id")
    )
    transcripts = side_files.parse_transcripts(transcript_lines)
    if root:
        n_partitions = max(recordings.rdd.getNumPartitions(), 1)
        listing_df = side_files.with_transcripts(
            recordings.drop("content"), transcripts
        )
        loaded_df = listing_df.repartitionByRange(n_partitions, "path").withColumn(
            "content", root.content(col("path"))
        )
    else:
        loaded_df = rebalance_if_scattered(
            side_files.with_transcripts(recordings, transcripts), ["speaker_id"]
        )
    clips = loaded_df.select(
        struct(col("content").alias("bytes"), "path").alias("audio"),
        "speaker_id",
        paths.base_name("path").alias("file_name"),
        "transcription",
        "transcription_normalised",
        parse_supported_layout(root, "content")["n_frames"].alias("n_frames"),
    )
    with new_run(files.sparkSession, output) as run:
        run.write(clips.filter(isnotnull("n_frames")), by=["speaker_id"])
        written_df = run.read()
        unreadable_recordings = recordings.select("path", "speaker_id").join(
            written_df.select("audio.path"), "path", "left_anti"
        )
        run.write_report("unreadable_recordings", unreadable_recordings)
        malformed_lines = transcripts.filter(col("problem") == "malformed")
        run.write_report(
            "malformed_lines", malformed_lines.select("path", "line_no", "line")
        )
    return written_df


def import_manifests(
    lines: DataFrame,
    audio_source: AudioSource,
    output: str,
    audio_column: str | None = None,
    text_column: str | None = None,
) -> DataFrame:
    """Write CSV manifest records as the 'train' split, with their audio embedded.

    Reports `rejected_lines`, and `dead_paths` for records whose audio could not be loaded.
    """
    records = side_files.parse_manifests(lines, audio_column, text_column)
    valid_records = records.filter(~col("rejected")).drop("line", "problem", "rejected")
    dataset = fetch_payloads(
        valid_records,
        col("audio_path"),
        audio_source,
        spread_by=struct("manifest", "line_no"),
    ).select(
        struct(col("payload").alias("bytes"), col("audio_path").alias("path")).alias(
            "audio"
        ),
        "transcript",
        "manifest",
        "line_no",
        length("payload").cast("bigint").alias("n_bytes"),
        lit(datasets.DEFAULT_SPLIT).alias("split"),
    )
    with new_run(lines.sparkSession, output) as run:
        run.write(dataset, by=["split"])
        written_df = run.read()
        run.write_report("rejected_lines", _select_rejected_lines(records))
        run.write_report(
            "dead_paths",
            written_df.filter(isnull("n_bytes")).select(
                "manifest", "line_no", "audio.path"
            ),
        )
    return written_df


def store_manifest_records(
    lines: DataFrame,
    output: str,
    audio_column: str | None = None,
    text_column: str | None = None,
) -> DataFrame:
    """Write CSV manifest records as the 'train' split, without reading the audio. Reports `rejected_lines`."""
    records = stage(side_files.parse_manifests(lines, audio_column, text_column))
    valid_records = records.filter(~col("rejected")).drop("line", "problem", "rejected")
    with new_run(lines.sparkSession, output) as run:
        run.write(
            valid_records.withColumn("split", lit(datasets.DEFAULT_SPLIT)), by=["split"]
        )
        run.write_report("rejected_lines", _select_rejected_lines(records))
    return run.read()


def _select_rejected_lines(records: DataFrame) -> DataFrame:
    return records.filter("rejected").select("manifest", "line_no", "line", "problem")


def convert_mixed_shards(
    spark: SparkSession, folder: str, output: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Convert each CSV, JSON and ORC file in a folder to a Parquet shard with the same base name and a unified schema.

    Rows keep their order and get a `record_no`; input columns named `record_no` or `shard` are prefixed with
    `source_`. Reports the `shards` with their file, format and missing columns (`lacking`), the `corrupt_records` with
    their raw text, and `unreadable_files`. Raises if two files map to the same shard.
    """
    read_result = read_mixed_shards(spark, folder, piece_bytes)
    shard = regexp_replace("path", r"\.[^.]*\z", paths.SHARD_SUFFIX).alias("shard")
    raise_on_violations(
        read_result.files.groupBy(shard).count().filter("count > 1"),
        "Files share a base name",
    )
    column_names = read_result.records.schema["values"].dataType.names
    value_columns = (
        col("values")[name].alias(
            f"source_{name}" if name in _POSITION_COLUMNS else name
        )
        for name in column_names
    )
    columns_by_file = read_result.columns.groupBy("path").agg(
        collect_set("column").alias("present")
    )
    missing_columns = array_except(
        lit(column_names), coalesce("present", array())
    ).alias("lacking")
    with new_run(spark, output) as run:
        valid_records = read_result.records.select(shard, "record_no", *value_columns)
        run.write(
            sort_for_write(
                valid_records,
                *_POSITION_COLUMNS,
                sizes=read_result.sizes.select(shard, "n_rows"),
            ),
            by=["shard"],
        )
        run.write_report(
            "corrupt_records",
            read_result.corrupt.select(shard, "path", "record_no", "raw"),
        )
        run.write_report(
            "shards",
            read_result.files.join(columns_by_file, "path", "left").select(
                shard, "path", "format", missing_columns
            ),
        )
        run.write_report("unreadable_files", read_result.unreadable)
    return run.read()


def convert_to_parquet(
    spark: SparkSession,
    folder: str,
    output: str,
    bytes_per_task: int = arrow.BYTES_PER_TASK,
) -> DataFrame:
    """Convert each Arrow file in a folder to a Parquet shard with the same base name, preserving row order."""
    stem = paths.strip_suffix(paths.base_name("_file"), arrow.ARROW_EXTENSION)
    df = arrow.read_arrow_files(spark, folder, bytes_per_task)
    if "shard" in df.columns:
        df = df.withColumnRenamed("shard", "source_shard")
    sharded_df = df.withColumn("shard", concat(stem, lit(paths.SHARD_SUFFIX)))
    with new_run(spark, output) as run:
        run.write(
            sharded_df.sortWithinPartitions("shard", *arrow.POSITION_COLUMNS).drop(
                *arrow.POSITION_COLUMNS
            ),
            by=["shard"],
        )
    return run.read()


def count_shard_rows(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Count the rows of each Parquet file in a folder. Skips and reports `unreadable_shards`."""
    shards = datasets.inspect_shards(spark, folder)
    if shards.isEmpty():
        logger.warning("No Parquet file in %s", folder)
    counts = shards.filter(isnull("error")).select("shard", "n_rows")
    with new_run(spark, output) as run:
        run.write(counts)
        run.write_report(
            "unreadable_shards",
            shards.filter(isnotnull("error")).select("shard", "error"),
        )
    return counts
