"""Commands that update a stored corpus incrementally, at a cost proportional to the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from vocalog.commands.inputs import (
    MetricOptions,
    GeneratorOptions,
    load_scheme,
    load_store,
    load_templates,
)
from vocalog.operators.columns import require_columns
from vocalog.operators.prompts import PromptSettings
from vocalog.plans import audio_store as audio_tables
from vocalog.plans import update
from vocalog.plans.refresh import refresh_corpus
from vocalog.sources.audio_table import AudioTable
from vocalog.sources.datasets import read_dataset, with_row_id
from vocalog.sources.outputs import get_latest_run


def refresh(
    spark: SparkSession,
    source: str,
    speaker_name: str,
    output: str,
    measures: MetricOptions,
    texts: GeneratorOptions = GeneratorOptions(),
    text_column: str = "text",
    labels: str = "v2",
    edges: str = "v2",
    templates: str | None = None,
) -> None:
    """Like describe-voice, but a rerun exports, annotates and describes only the clips that are new or have changed.

    Clips without a `clip_id` are known by their shard and their position in it.
    """
    clips = read_dataset(spark, source)
    if "clip_id" not in clips.columns:
        clips = clips.withColumn("clip_id", concat_ws(":", "shard", "row_no"))
    metric_inputs = measures.load(spark, source, text_column)
    scheme = load_scheme(spark, labels, edges)
    prompt_settings = PromptSettings(
        templates=load_templates(spark, templates),
        single_speaker=True,
        speaker_name=speaker_name,
    )
    refresh_corpus(
        clips,
        metric_inputs,
        scheme,
        prompt_settings,
        output,
        texts.writer(),
        bool(texts.per_row),
    )
    print(get_latest_run(spark, output).read_json("summary.json"))


def store_audio(
    spark: SparkSession,
    source: str,
    table: str,
    key: str = "clip_id",
    audio_store: str | None = None,
    clips_per_bucket: int = audio_tables.CLIPS_PER_BUCKET,
) -> None:
    """Write a corpus and its audio to a bucketed table, so merge-set never has to shuffle or rewrite the audio."""
    clips = read_dataset(spark, source, "clip_id")
    store = load_store(spark, audio_store, source)
    audio_tables.store_audio(clips, store, table, key, clips_per_bucket)


def add_clips(
    spark: SparkSession, source: str, table: str, audio_store: str | None = None
) -> None:
    """Append new clips to a table created by store-audio, leaving its existing audio untouched.

    The source must have the table's key column. If it has no `clip_id`, IDs continue from the table's maximum.
    """
    clips = read_dataset(spark, source)
    audio_table = AudioTable.open(spark, table)
    require_columns(clips, [audio_table.buckets.key], "Adding clips")
    if "clip_id" not in clips.columns:
        max_clip_id = audio_table.clips().agg(F.max("clip_id")).first()[0] or 0
        clips = with_row_id(clips, "clip_id").withColumn(
            "clip_id", col("clip_id") + max_clip_id + 1
        )
    added_clips = audio_tables.add_clips(
        clips, load_store(spark, audio_store, source), table
    )
    print(f"Added {added_clips.count()} clips")


def rebuild_table(
    spark: SparkSession,
    table: str,
    remove: str | None = None,
    clips_per_bucket: int = audio_tables.CLIPS_PER_BUCKET,
) -> None:
    """Rebucket a store-audio table for its current size, dropping clips that match the SQL predicate `remove`."""
    audio_tables.rebuild_table(
        spark, table, None if remove is None else F.expr(remove), clips_per_bucket
    )


def merge_set(
    spark: SparkSession,
    metadata: str,
    table: str,
    name: str,
    id_column: str | None = None,
    drop: Sequence[str] = (),
    strict: bool = False,
    extend: bool = False,
) -> None:
    """Add, replace or extend a named metadata set in a store-audio table. Reads of the table include all its sets."""
    metadata_df = read_dataset(spark, metadata).drop(
        "corpus", "split", "shard", "row_no", *drop
    )
    audio_tables.merge_set(metadata_df, table, name, id_column, strict, extend)


def remove_rows(spark: SparkSession, folder: str, where: str) -> None:
    """Delete rows matching a SQL predicate from a directory, rewriting only the affected shards."""
    _show_version_summary(update.remove_rows(spark, folder, F.expr(where)))


def withdraw_speakers(
    spark: SparkSession, folder: str, speakers: Sequence[int]
) -> None:
    """Delete all rows for the given speakers from a directory, rewriting only the affected shards."""
    _show_version_summary(update.withdraw_speakers(spark, folder, speakers))


def set_values(
    spark: SparkSession, folder: str, values: dict[str, str], where: str = "true"
) -> None:
    """Set columns to SQL expressions in rows matching `where`, rewriting only the shards that change."""
    _show_version_summary(
        update.set_values(
            spark,
            folder,
            {name: F.expr(expr) for name, expr in values.items()},
            F.expr(where),
        )
    )


def _show_version_summary(shards: DataFrame) -> None:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_rows", "n_removed"))
    shards.groupBy("version").agg(count("*").alias("n_shards"), *sum_exprs).orderBy(
        "version"
    ).show()
