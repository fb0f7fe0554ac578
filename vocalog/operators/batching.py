"""Batch inference on padded batches of clips, bucketed by length.

Clip lengths are read from the WAV headers first. The length histogram is split into partitions with equal sample
counts, so the audio is shuffled only once and a heavily skewed length is spread over as many partitions as needed. Each
task sorts its partition, loads the model once, and packs adjacent clips into batches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    explode_outer,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vocalog.functions import signal, wav
from vocalog.functions.literals import nested_literal
from vocalog.functions.wav import Sound
from vocalog.session import materialize

BATCH_STATS_COLUMNS = ("n_samples", "batch_id", "n_padding")

# Partition size in multiples of `max_samples`. The minimum amortizes the partial last batch; the maximum bounds the sort.
_BUDGETS_PER_TASK = 16, 512
_LENGTH_BUCKETS_PER_DOUBLING = 32


class Batch(NamedTuple):
    """A float32 `samples` array of shape (clip, channel, time), zero-padded beyond each clip's length."""

    samples: np.ndarray
    lengths: np.ndarray
    sample_rate: int

    def cut(self, seconds: int) -> "Batch":
        limit = seconds * self.sample_rate
        return Batch(
            self.samples[..., :limit], np.minimum(self.lengths, limit), self.sample_rate
        )

    def sounds(self) -> list[Sound]:
        """Return each clip as a mono signal with the padding removed."""
        return [
            Sound(clip[:, :n].mean(0, float), self.sample_rate)
            for clip, n in zip(self.samples, self.lengths)
        ]


@dataclass(frozen=True)
class Model:
    """A named model. `load` is called once per task with a device name and returns the per-`Batch` inference function.

    Stored results are reused while `name` is unchanged, so new weights need a new name.
    """

    name: str
    load: Callable[[str], Callable[[Batch], Any]]

    def __post_init__(self) -> None:
        if not self.name:
            raise ValueError(
                "A model needs a name, by which its stored results are recognised"
            )


def as_batch_model(measure_fn: Callable[[Sound], Any]) -> Callable[[Batch], list]:
    """Wrap a function of a single mono signal so that it accepts batches."""
    return lambda batch: [measure_fn(sound) for sound in batch.sounds()]


@dataclass(frozen=True)
class BatchConfig:
    """Input format, batch size limits and devices for a model.

    A batch holds at most `max_clips` clips, and its padded size (clip count times longest clip) is at most
    `max_samples`; a longer clip gets its own batch and is not truncated. `max_padding` caps the ratio of padding to real
    samples. The mono signal is copied to every channel, unless `downmix` is off and the recording has exactly
    `channels` channels. `devices` are assigned to tasks round-robin.
    """

    rate: int = 16000
    channels: int = 1
    max_samples: int = 480_000
    max_clips: int | None = None
    max_padding: float = 0.25
    downmix: bool = True
    devices: Sequence[str] = ("cpu",)

    def __post_init__(self) -> None:
        if (
            min(self.rate, self.channels, self.max_samples, len(self.devices)) < 1
            or self.max_clips == 0
        ):
            raise ValueError(
                "rate, channels, max_samples and max_clips must be at least 1, and a device is needed"
            )

    def admits(self, n_clips: int, n_samples: int, max_length: int) -> bool:
        capacity = min(self.max_samples, (1 + self.max_padding) * n_samples)
        return n_clips * max_length <= capacity and n_clips <= (
            self.max_clips or n_clips
        )

    def signals(self, content: bytes) -> np.ndarray:
        """Decode a recording and resample it to the model's rate. Returns one row per channel, or a single mono row."""
        channels = wav.decode_channels(content)
        if self.downmix or len(channels) != self.channels:
            channels = [wav.downmix_to_mono(channels)]
        return np.stack(
            [signal.resample(channel, self.rate).samples for channel in channels]
        )


class BatchResult(NamedTuple):
    """The model's results in `rows`, and the `clip_id` and `problem` of each skipped clip in `left_out`."""

    rows: DataFrame
    left_out: DataFrame


def map_batches(
    clips: DataFrame, model: Model, schema: str, config: BatchConfig = BatchConfig()
) -> BatchResult:
    """Run batch inference, replacing `payload` with `BATCH_STATS_COLUMNS` and the model's output columns.

    The model returns one dict per clip, matching `schema`. The stats columns hold the clip's length at the model's
    rate, the id of its batch, and the number of padding samples appended. Clips flagged 'no_audio', 'unreadable' or
    'no_frames' are skipped. An existing WAV `layout` column is reused.
    """
    if "layout" not in clips.columns:
        clips = clips.withColumn(
            "layout", explode_outer(array(wav.wav_layout("payload")))
        )
    n_samples = expr(
        f"(layout.n_frames * {config.rate} + layout.sample_rate - 1) div layout.sample_rate"
    )
    clips_with_length = clips.withColumn("_length", n_samples)
    problem = when(isnull("payload"), "no_audio").when(isnull("layout"), "unreadable")
    problem = problem.when(n_samples == 0, "no_frames")
    lengths = materialize(
        clips_with_length.select("clip_id", "_length", problem.alias("problem"))
    )
    n_partitions, target_partition = _assign_partitions(
        lengths.where("_length > 0"), config
    )

    result_schema = StructType.fromDDL(
        f"{' long, '.join(BATCH_STATS_COLUMNS)} long, {schema}"
    )
    result_arrow_type = to_arrow_type(result_schema)
    partitioned_df = (
        clips_with_length.where("_length > 0")
        .drop("layout", *result_schema.names)
        .repartitionById(n_partitions, target_partition)
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        load_model = cache(
            lambda: model.load(config.devices[partition_id % len(config.devices)])
        )
        for batch_id, batch in enumerate(
            _pack_batches(batches, config), partition_id << 32
        ):
            sizes = batch["_length"].to_pylist()
            samples = np.zeros((len(sizes), config.channels, sizes[-1]), np.float32)
            for padded, size, payload in zip(samples, sizes, batch["payload"]):
                padded[:, :size] = config.signals(payload.as_py())
            results = zip(
                load_model()(Batch(samples, np.array(sizes), config.rate)),
                sizes,
                strict=True,
            )
            records = [
                result
                | dict(zip(BATCH_STATS_COLUMNS, (size, batch_id, sizes[-1] - size)))
                for result, size in results
            ]
            passthrough = batch.drop_columns(["payload", "_length"])
            columns = (
                passthrough.columns + pa.array(records, result_arrow_type).flatten()
            )
            yield pa.record_batch(
                columns, names=passthrough.column_names + result_schema.names
            )

    output_schema = StructType(
        partitioned_df.drop("payload", "_length").schema.fields + result_schema.fields
    )
    output_df = partitioned_df.sortWithinPartitions("_length", "clip_id").mapInArrow(
        predict_partition, output_schema
    )
    return BatchResult(output_df, lengths.where(isnotnull("problem")).drop("_length"))


def summarise_padding(df: DataFrame) -> dict:
    """Return the clip, batch and sample counts of the model's input, and the fraction of it that was padding."""
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_samples", "n_padding")
    )
    stats = df.agg(
        count("*").alias("n_clips"),
        count_distinct("batch_id").alias("n_batches"),
        *totals,
    ).first()
    return stats.asDict() | {
        "padding_share": stats.n_padding / max(stats.n_samples + stats.n_padding, 1)
    }


def _assign_partitions(lengths: DataFrame, config: BatchConfig) -> tuple[int, Column]:
    """Return the partition count and each clip's partition id. Clips are spread by hash within narrow length buckets."""
    length_bucket = floor(log2("_length") * _LENGTH_BUCKETS_PER_DOUBLING).cast("int")
    samples_by_bucket = dict(lengths.groupBy(length_bucket).sum("_length").collect())
    bucket_sizes = [
        samples_by_bucket.get(bucket, 0)
        for bucket in range(max(samples_by_bucket, default=0) + 1)
    ]
    total = max(sum(bucket_sizes), 1)
    n_cores = lengths.sparkSession.sparkContext.defaultParallelism
    max_partitions, min_partitions = (
        total / (n_budgets * config.max_samples) for n_budgets in _BUDGETS_PER_TASK
    )
    n_partitions = max(min(n_cores, int(max_partitions)), math.ceil(min_partitions))
    bucket_start, bucket_size = (
        nested_literal(values, "array<long>")[length_bucket]
        for values in ([0, *accumulate(bucket_sizes)], bucket_sizes)
    )
    offset = bucket_start + bucket_size * (
        pmod(xxhash64("clip_id"), lit(2**30)) / 2**30
    )
    return n_partitions, least(
        floor(offset / total * n_partitions), lit(n_partitions - 1)
    ).cast("int")


def _pack_batches(
    batches: Iterator[pa.RecordBatch], config: BatchConfig
) -> Iterator[pa.RecordBatch]:
    """Greedily pack length-sorted rows into the largest batches that `config` allows."""
    buffer, n_clips, n_samples = [], 0, 0
    for batch in batches:
        start = 0
        for i, length in enumerate(batch["_length"].to_pylist()):
            if n_clips and not config.admits(n_clips + 1, n_samples + length, length):
                yield pa.concat_batches([*buffer, batch[start:i]])
                buffer, start, n_clips, n_samples = [], i, 0, 0
            n_clips = n_clips + 1
            n_samples = n_samples + length
        buffer.append(batch[start:])
    if n_clips:
        yield pa.concat_batches(buffer)
