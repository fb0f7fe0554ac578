"""Resumable text generation that checkpoints responses, so an interrupted run loses little work.

Each task saves its responses incrementally to atomically written files:

    <progress>/split=train/<key of the first request>.parquet

On restart, requests are anti-joined with the saved responses and only the pending ones are sent.
"""

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vocalog.session import materialize_and_sum
from vocalog.sources.filesystem import (
    escape_glob,
    open_in_task,
    qualify_path,
    write_atomically,
)
from vocalog.sources.small_files import batched_file_listing


@dataclass(frozen=True)
class SamplingParams:
    """Token sampling parameters. A temperature of 0 means greedy decoding."""

    temperature: float = 0.6
    max_new_tokens: int = 256


class GenerationRequest(NamedTuple):
    """Generator input: chat messages, their template values, and a key that seeds sampling."""

    key: bytes
    messages: Sequence[Mapping[str, str]]
    keywords: Mapping[str, str]
    sampling: SamplingParams


Generator = Callable[[Sequence[GenerationRequest]], Sequence[str]]


@dataclass(frozen=True)
class GenerationConfig:
    """A text generator and its batching, checkpoint and retry settings.

    `load` runs once per task and returns the generator, which processes `batch_size` requests at a time. Saved
    responses are reused only if `name` and `sampling` match. One task runs per `chunk_rows` requests, up to
    `max_tasks`, each with `threads` concurrent batches. A task saves after `save_every` batches or one chunk, whichever
    comes first, and also when the generator exhausts its retries.
    """

    load: Callable[[], Generator]
    name: str
    sampling: SamplingParams = SamplingParams()
    batch_size: int = 32
    save_every: int = 500
    chunk_rows: int = 1000
    max_tasks: int | None = None
    threads: int = 1
    attempts: int = 5
    retry_delay_seconds: float = 5.0

    def __post_init__(self) -> None:
        if not self.name:
            raise ValueError(
                "A generator needs a name, by which its saved answers are recognised"
            )
        if (
            min(
                self.batch_size,
                self.save_every,
                self.chunk_rows,
                self.threads,
                self.attempts,
            )
            < 1
        ):
            raise ValueError(
                "batch_size, save_every, chunk_rows, threads and attempts must be at least 1"
            )

    @property
    def identity(self) -> str:
        return f"{self.name} {self.sampling}"


def read_saved_responses(spark: SparkSession, progress: str) -> DataFrame:
    """Read one `text_description` per `request_key` from the `progress` directory."""
    reader = spark.read.schema("request_key binary, text_description string")
    with batched_file_listing(spark):
        responses_df = reader.parquet(
            escape_glob(progress), recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
    return responses_df.groupBy("request_key").agg(
        F.min("text_description").alias("text_description")
    )


def generate(
    requests: DataFrame,
    generation: GenerationConfig,
    progress: str,
    saved_by: Sequence[str] = (),
) -> None:
    """Generate and save responses for requests (`request_key`, `messages`, `keywords`) that have none saved yet.

    The `progress` directory must already exist. Output is partitioned by the `saved_by` columns.
    """
    spark = requests.sparkSession
    prev_n_pending = math.inf
    sort_cols = [*saved_by, "request_key"]
    while True:
        pending_df = requests.join(
            read_saved_responses(spark, progress), "request_key", "left_anti"
        )
        requests, n_pending = materialize_and_sum(pending_df, lit(1))
        if not n_pending:
            return
        if n_pending >= prev_n_pending:
            raise RuntimeError(
                f"Saved answers do not show up in {progress}; all executors must share that folder"
            )
        n_tasks = min(
            math.ceil(n_pending / generation.chunk_rows),
            generation.max_tasks or n_pending,
        )
        partitioned_df = requests.repartitionByRange(
            n_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        process_partition = partial(
            _generate_and_save, generation, qualify_path(spark, progress), saved_by
        )
        partitioned_df.mapInArrow(process_partition, "n_answered long").count()
        prev_n_pending = n_pending


def _generate_and_save(
    generation: GenerationConfig,
    progress: str,
    saved_by: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = open_in_task(progress)
    load_generator = cache(generation.load)

    def get_partition_dir(row: Mapping) -> str:
        return "/".join(
            [root, *(f"{name}={quote(str(row[name]), safe=' ')}" for name in saved_by)]
        )

    def build_request(row: Mapping) -> GenerationRequest:
        keywords = {
            name: value for name, value in row["keywords"].items() if value is not None
        }
        return GenerationRequest(
            row["request_key"], row["messages"], keywords, generation.sampling
        )

    def process_chunk(
        chunk: Sequence[GenerationRequest], partition_dir: str, pool: ThreadPoolExecutor
    ) -> int:
        # File names are deterministic, so a retried task can skip requests that an earlier attempt saved.
        while (
            chunk
            and fs.get_file_info(
                path := f"{partition_dir}/{chunk[0].key.hex()}.parquet"
            ).is_file
        ):
            saved_keys = set(
                pq.read_table(path, filesystem=fs, partitioning=None)[
                    "request_key"
                ].to_pylist()
            )
            chunk = [request for request in chunk if request.key not in saved_keys]
        if not chunk:
            return 0
        responses = []
        try:
            for batch_responses in pool.map(
                partial(_generate_with_retries, load_generator(), generation),
                batched(chunk, generation.batch_size),
            ):
                responses += batch_responses
        finally:
            if responses:
                buffer = pa.BufferOutputStream()
                keys = [request.key for request in chunk[: len(responses)]]
                pq.write_table(
                    pa.table({"request_key": keys, "text_description": responses}),
                    buffer,
                )
                fs.create_dir(partition_dir)
                write_atomically(fs, path, buffer.getvalue())
        return len(responses)

    rows_per_save = min(
        generation.batch_size * generation.save_every, generation.chunk_rows
    )
    with ThreadPoolExecutor(generation.threads) as pool:
        for partition_dir, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), get_partition_dir
        ):
            for chunk in batched(map(build_request, rows), rows_per_save):
                yield pa.record_batch(
                    {"n_answered": [process_chunk(chunk, partition_dir, pool)]}
                )


def _generate_with_retries(
    generator: Generator,
    generation: GenerationConfig,
    requests: Sequence[GenerationRequest],
) -> Sequence[str]:
    for attempt in range(1, generation.attempts + 1):
        try:
            responses = generator(requests)
            if len(responses) != len(requests) or None in responses:
                raise ValueError("The generator must return one text for each request")
            return responses
        except Exception as error:
            if attempt == generation.attempts:
                raise RuntimeError(
                    f"The generator failed {attempt} times: {error}"
                ) from error
            time.sleep(generation.retry_delay_seconds)
