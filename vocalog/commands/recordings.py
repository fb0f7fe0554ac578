"""Commands for ingesting, converting, exporting and annotating audio.

Clips without embedded bytes are read from their path. Relative paths are resolved against `audio_store`, which
defaults to the source directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from pkgutil import resolve_name
from typing import Literal

from pyspark.sql import SparkSession

from vocalog.commands.inputs import MetricOptions, load_model, load_scheme, load_store
from vocalog.operators import acoustics
from vocalog.operators.columns import rename
from vocalog.operators.side_files import parse_manifests
from vocalog.plans import export, inference, ingest, inventory, recipes
from vocalog.plans.annotate import (
    annotate_corpus,
    resolve_model_output,
    require_tracks_or_models,
)
from vocalog.sources.datasets import read_dataset, read_readable_shards
from vocalog.sources.files import read_lines
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.records import PIECE_BYTES, read_csv_records
from vocalog.sources.tree import list_tree


def build_speaker_tables(
    spark: SparkSession, waves: str, transcripts: str, output: str
) -> None:
    """Build one table per speaker from a directory tree of `<speaker>/.../*.wav` and transcript files."""
    tree = list_tree(spark, waves).whole()
    transcript_lines = read_lines(spark, transcripts)
    ingest.build_speaker_tables(
        tree.files(), transcript_lines, output, folder="", root=tree.folder
    )


def import_manifests(
    spark: SparkSession,
    manifests: str,
    output: str,
    audio_store: str | None = None,
    audio_column: str | None = None,
    text_column: str | None = None,
    embed_audio: bool = True,
    piece_bytes: int = PIECE_BYTES,
) -> None:
    """Import CSV manifests of audio paths and transcripts as a dataset, embedding the audio by default.

    Unless column names are given, each file is expected to have just those two columns. Large files are read in
    parallel in splits of `piece_bytes`, even when quoted transcripts span multiple lines.
    """
    records = read_csv_records(spark, manifests, piece_bytes)
    if embed_audio:
        ingest.import_manifests(
            records,
            load_store(spark, audio_store, manifests),
            output,
            audio_column,
            text_column,
        )
    else:
        ingest.store_manifest_records(records, output, audio_column, text_column)


def tag_manifests(
    spark: SparkSession,
    manifests: str,
    output: str,
    measures: MetricOptions,
    audio_column: str | None = None,
    text_column: str | None = None,
    labels: str = "v2",
    edges: str = "v2",
) -> None:
    """Annotate and tag the recordings listed in CSV manifests. All metrics except speaking rate require a model."""
    records = parse_manifests(
        read_csv_records(spark, manifests), audio_column, text_column
    )
    recipes.tag_manifests(
        records,
        measures.load(spark, manifests),
        load_scheme(spark, labels, edges),
        output,
    )


def convert(spark: SparkSession, source: str, output: str) -> None:
    """Convert a directory of Arrow shards to Parquet."""
    ingest.convert_to_parquet(spark, source, output)


def convert_mixed(
    spark: SparkSession, source: str, output: str, piece_bytes: int = PIECE_BYTES
) -> None:
    """Convert a directory of CSV, JSON and ORC shards to Parquet with one schema, quarantining corrupt records."""
    ingest.convert_mixed_shards(spark, source, output, piece_bytes)


def take_inventory(spark: SparkSession, root: str, output: str) -> None:
    """List all files under `root` and count the files, WAV files, empty files and bytes under each directory."""
    inventory.take_inventory(spark, root, output)


def measure_recordings(
    spark: SparkSession,
    root: str,
    transcripts: str,
    output: str,
    decoder: str | None = None,
) -> None:
    """Report the format, duration, level and word rate of each recording in a directory tree.

    `transcripts` is a CSV file of root-relative paths and transcripts, or a dataset with `file_name` and `text`.
    `decoder` is the `module:name` of a function that decodes the bytes of a non-WAV file into a `Sound`.
    """
    if transcripts.endswith(".csv"):
        records = parse_manifests(read_csv_records(spark, transcripts))
        transcripts_df = records.filter("NOT rejected").selectExpr(
            "audio_path AS path", "transcript AS text"
        )
    else:
        transcripts_df = read_dataset(spark, transcripts).selectExpr(
            "file_name AS path", "text"
        )
    inventory.measure_recordings(
        root, transcripts_df, output, decoder and resolve_name(decoder)
    )


def transcode(
    spark: SparkSession,
    source: str,
    output: str,
    decoder: str | None = None,
    audio_store: str | None = None,
) -> None:
    """Embed all audio as 16-bit PCM WAV. `decoder` is the `module:name` of a function that decodes other formats."""
    clips = read_dataset(spark, source, "clip_id")
    store = load_store(spark, audio_store, source)
    export.transcode(clips, store, output, decoder and resolve_name(decoder))


def export_audio(
    spark: SparkSession, source: str, output: str, audio_store: str | None = None
) -> None:
    """Export each clip's audio to a WAV file and add the file name to the shards."""
    clips, unreadable_shards = read_readable_shards(spark, source, "clip_id")
    export.export_audio(
        clips, load_store(spark, audio_store, source), output, unreadable_shards
    )
    print(f"File names count from {get_latest_run(spark, output).path}")


def export_preview(
    spark: SparkSession,
    source: str,
    output: str,
    audio_store: str | None = None,
    rows: int = export.PREVIEW_ROWS,
) -> None:
    """Export the first `rows` clips of each shard as WAV files for preview."""
    clips = read_dataset(spark, source, "clip_id")
    export.export_preview(clips, load_store(spark, audio_store, source), output, rows)


def prepare_waveforms(
    spark: SparkSession,
    source: str,
    output: str,
    audio_store: str | None = None,
    rate: int = acoustics.MODEL_SAMPLE_RATE,
    max_seconds: int = acoustics.QUALITY_SECONDS,
) -> None:
    """Downmix all audio to mono, resample it to `rate` and truncate it to `max_seconds`."""
    clips = read_dataset(spark, source, "clip_id")
    export.prepare_waveforms(
        clips, load_store(spark, audio_store, source), output, rate, max_seconds
    )


def separate(
    spark: SparkSession,
    source: str,
    separator: str,
    output: str,
    audio_store: str | None = None,
    audio_column: str = "audio",
    rate: int = acoustics.SEPARATOR_BATCHING.rate,
    channels: int = acoustics.SEPARATOR_BATCHING.channels,
    batch_size: int = acoustics.SEPARATOR_BATCHING.max_clips,
    downmix: bool = True,
    devices: Sequence[str] = acoustics.SEPARATOR_BATCHING.devices,
) -> None:
    """Run source separation on each clip with `separator` (`module:name`) and write vocal and non-vocal WAV files.

    If `downmix` is false, recordings whose channel count matches the separator's keep their channels.
    """
    overrides = {
        "rate": rate,
        "channels": channels,
        "max_clips": batch_size,
        "downmix": downmix,
        "devices": devices,
    }
    clips = read_dataset(spark, source, "clip_id")
    store = load_store(spark, audio_store, source)
    batching = replace(acoustics.SEPARATOR_BATCHING, **overrides)
    inference.separate_tracks(
        clips, store, load_model(separator), output, batching, audio_column
    )


def split_vocals(spark: SparkSession, source: str, output: str) -> None:
    """Mix a table of stored stems down to one vocal and one non-vocal track per clip."""
    stems = read_dataset(spark, source, "clip_id")
    if "stem" not in stems.columns:
        raise ValueError(
            "The source holds no stems, so a separator is needed: see the command separate"
        )
    export.split_vocals(stems, output)


def annotate(
    spark: SparkSession,
    source: str,
    output: str,
    measures: MetricOptions,
    audio_column: str = "audio",
    text_column: str = "text",
    quality: bool = True,
    rate_only: bool = False,
    by: Literal["shard", "split"] = "shard",
) -> None:
    """Add pitch, noise, reverberation, speaking rate and quality scores to raw clips.

    `source` is a directory of shards or splits. Precomputed tracks or models are required unless `rate_only` is set.
    Without voice segments, the speaking rate is computed over the full audio duration.
    """
    clips = rename(
        read_dataset(spark, source, "clip_id"),
        {audio_column: "audio", text_column: "text"},
    )
    inputs = measures.load(spark, source)
    if not rate_only:
        require_tracks_or_models(inputs.tracks, inputs.models)
    model_outputs = resolve_model_output(
        clips, inputs.store, inputs.tracks, inputs.segments, inputs.models, output
    )
    annotate_corpus(
        clips,
        *model_outputs,
        inputs.lexicon,
        output,
        store=inputs.store,
        by=by,
        with_quality=quality,
    )
