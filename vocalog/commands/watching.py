"""Streaming commands that watch a directory.

Each processes the available files and stops, or keeps running if a trigger interval is set with `every`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vocalog.commands.inputs import load_scheme
from vocalog.sources.files import read_audio_files
from vocalog.streaming import jobs
from vocalog.streaming.tables import read_shard_stream


@dataclass(frozen=True)
class WatchOptions:
    """Options for streaming shards. Without a DDL `schema`, it is inferred from the shards present at startup."""

    schema: str | None = None
    new_names: dict[str, str] | None = None
    every: str | None = None

    def rows(self, spark: SparkSession, path: str) -> DataFrame:
        return read_shard_stream(spark, path, self.schema, self.new_names)


def watch_tags(
    spark: SparkSession,
    source: str,
    output: str,
    labels: str = "v2",
    edges: str = "v2",
    quality: bool = True,
    watch: WatchOptions = WatchOptions(),
) -> None:
    """Clean and tag annotated shards as they arrive, preserving all input columns."""
    scheme = load_scheme(spark, labels, edges, pitch=False, quality=quality)
    jobs.tag_utterances(watch.rows(spark, source), scheme, output, watch.every)


def watch_noise(
    spark: SparkSession,
    source: str,
    output: str,
    labels: str = "v2",
    edges: str = "v2",
    watch: WatchOptions = WatchOptions(),
) -> None:
    """Count noise labels per corpus and hourly `annotated_at` window as annotated shards arrive."""
    jobs.count_noise_labels(
        watch.rows(spark, source),
        load_scheme(spark, labels, edges),
        output,
        every=watch.every,
    )


def watch_hours(
    spark: SparkSession,
    source: str,
    output: str,
    wait_hours: int = 2,
    watch: WatchOptions = WatchOptions(),
) -> None:
    """Emit per-corpus totals once per hourly window, `wait_hours` after it ends, and count late-arriving rows."""
    jobs.aggregate_hourly_totals(
        watch.rows(spark, source), output, wait_hours, watch.every
    )


def watch_pitch(
    spark: SparkSession,
    source: str,
    output: str,
    labels: str = "v2",
    edges: str = "v2",
    watch: WatchOptions = WatchOptions(),
) -> None:
    """Maintain each speaker's running mean pitch and pitch label."""
    jobs.track_speaker_pitch(
        watch.rows(spark, source),
        load_scheme(spark, labels, edges),
        output,
        watch.every,
    )


def watch_measures(
    spark: SparkSession, source: str, output: str, watch: WatchOptions = WatchOptions()
) -> None:
    """Maintain running statistics for each metric per corpus."""
    jobs.track_measures(watch.rows(spark, source), output, watch.every)


def watch_scores(
    spark: SparkSession,
    clips: str,
    scores: str,
    output: str,
    scores_schema: str | None = None,
    max_disorder: str | None = None,
    watch: WatchOptions = WatchOptions(),
) -> None:
    """Join the clip stream with a stream of quality scores from a separate scorer."""
    streams = watch.rows(spark, clips), read_shard_stream(spark, scores, scores_schema)
    jobs.join_clips_with_scores(
        *streams, output, max_disorder=max_disorder, every=watch.every
    )


def watch_recordings(
    spark: SparkSession, waves: str, output: str, every: str | None = None
) -> None:
    """Ingest WAV files as they arrive in the speaker directories and maintain per-speaker totals."""
    audio_stream = read_audio_files(spark, waves, stream=True)
    jobs.ingest_recordings(
        audio_stream, output, folder="", every=every, pcm16_only=False
    )


def watch_generation(
    spark: SparkSession, log: str, output: str, watch: WatchOptions = WatchOptions()
) -> None:
    """Monitor a description generation run's throughput, retries and failures from its request log."""
    jobs.watch_generation(watch.rows(spark, log), output, watch.every)
