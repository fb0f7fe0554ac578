"""Versioned output folders.

Jobs never overwrite or delete data. Each job writes its table, reports and settings to the next numbered
run in its output folder, then commits the run with a completion marker:

    <output>/run-000002/data/            main table
    <output>/run-000002/reports/<name>/  report tables
    <output>/run-000002/_COMPLETE

Readers use the latest complete run, so a rerun replaces all of a job's results atomically, a job can
write to the folder it reads from, and an interrupted job leaves the last committed state intact. A run supersedes
the plain shards that were in its folder when it started; shards added or modified later are read alongside it.
A job that updates a folder's existing contents starts its run from the `FolderSnapshot` that it read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from vocalog.session import PORTABLE_TIMESTAMPS_CONF, SMALL_ARROW_BATCHES_CONF, defaults
from vocalog.sources import filesystem
from vocalog.sources.files import Folder
from vocalog.sources.small_files import batched_file_listing, write_partitioned

DATA_TABLE = "data"
CHANGES_LAYOUT_FILE = "_changes.json"
EPOCH_MARKER_PREFIX = "_EPOCH-"
_RUN_PATTERN = "run-[0-9]*"
_LAYOUT_FILE = "_layout.json"
_REPLACED_FILE = "_replaced_shards.json"

# Maps each plain shard's path, relative to the folder, to its size and modification time.
ShardVersions = Mapping[str, list[int]]


class ConcurrentUpdateError(RuntimeError):
    """Another job modified the data that an update was based on. The update has no effect and can be retried."""


@dataclass(frozen=True)
class Run:
    """The results of one job execution within an output folder."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]

    def later_shards(self, shards: ShardVersions) -> list[str]:
        """Return the output folder's plain `shards` that were added or modified since this run."""
        replaced_shards = (
            self.read_json(_REPLACED_FILE) if self.has(_REPLACED_FILE) else {}
        )
        return sorted(
            name
            for name, version in shards.items()
            if replaced_shards.get(name) != version
        )

    def write(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        name: str = DATA_TABLE,
        linked: Sequence[str] = (),
    ) -> None:
        """Write a table as Parquet, partitioned by the `by` columns, without a shuffle.

        The `linked` audio columns store only the path of a file in the run's folder; its bytes are loaded on read.
        """
        with defaults(self.spark, PORTABLE_TIMESTAMPS_CONF | SMALL_ARROW_BATCHES_CONF):
            write_partitioned(df, f"{self.path}/{name}", by)
        self.note_layout(df, by, name, linked)

    def note_layout(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        name: str = DATA_TABLE,
        linked: Sequence[str] = (),
    ) -> None:
        layout = {
            "schema": df.schema.jsonValue(),
            "by": list(by),
            "linked": list(linked),
        }
        self.write_json(f"{name}/{_LAYOUT_FILE}", layout)

    def folders(self) -> list[str]:
        """Return the partition columns of the run's main table."""
        return self.read_json(f"{DATA_TABLE}/{_LAYOUT_FILE}")["by"]

    def read(self, name: str = DATA_TABLE) -> DataFrame:
        df = read_runs([self], name)
        for column in self.read_json(f"{name}/{_LAYOUT_FILE}").get("linked", ()):
            content = Folder.at(self.spark, self.path).content(col(column)["path"])
            df = df.withColumn(column, col(column).withField("bytes", content))
        return df

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{name}")

    def write_report(self, name: str, df: DataFrame) -> None:
        self.write(df, name=f"reports/{name}")

    def report(self, name: str) -> DataFrame:
        return self.read(f"reports/{name}")

    def write_json(self, name: str, value: Any) -> None:
        filesystem.write_json(self.spark, f"{self.path}/{name}", value)

    def read_json(self, name: str) -> Any:
        return filesystem.read_json(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class FolderSnapshot:
    """A folder's latest complete `run` and plain `shards` at the time a job started reading it."""

    spark: SparkSession
    folder: str
    run: Run | None
    shards: ShardVersions

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> FolderSnapshot:
        return cls(
            spark,
            folder,
            get_latest_run(spark, folder),
            list_plain_shards(spark, folder),
        )

    def current_shards(self) -> list[str]:
        """Return the plain shards that the run has not superseded."""
        return self.run.later_shards(self.shards) if self.run else sorted(self.shards)

    @contextmanager
    def next_run(self) -> Iterator[Run]:
        """Start a run like `new_run`, but supersede only the contents of this snapshot.

        Shards added since the snapshot are read alongside the run. If another run has completed in the meantime,
        committing this one would lose that update, so it is left incomplete and `ConcurrentUpdateError` is raised.
        """
        with _new_run_replacing_shards(self.spark, self.folder, self.shards) as run:
            yield run
            if get_latest_run(self.spark, self.folder) != self.run:
                raise ConcurrentUpdateError(
                    f"Another job has updated {self.folder} since this one read it"
                )


def list_plain_shards(spark: SparkSession, folder: str) -> ShardVersions:
    """Return the size and modification time of a folder's top-level shards or, if it has none, those in subfolders."""
    top_level_shards = filesystem.glob_versions(spark, folder, "*.parquet")
    return top_level_shards or filesystem.glob_versions(spark, folder, "*/*.parquet")


def _list_runs(spark: SparkSession, output: str) -> list[Run]:
    return [
        Run(spark, f"{output}/{name}")
        for name in filesystem.glob_names(spark, output, _RUN_PATTERN)
    ]


def _claim_run(spark: SparkSession, output: str) -> Run:
    run_number = (
        max(
            (int(run.path.rsplit("-", 1)[1]) for run in _list_runs(spark, output)),
            default=0,
        )
        + 1
    )
    while not filesystem.create_marker(
        spark, f"{output}/run-{run_number:06d}/_STARTED"
    ):
        run_number += 1
    return Run(spark, f"{output}/run-{run_number:06d}")


@contextmanager
def _new_run_replacing_shards(
    spark: SparkSession, output: str, shards: ShardVersions
) -> Iterator[Run]:
    run = _claim_run(spark, output)
    if shards:
        run.write_json(_REPLACED_FILE, shards)
    yield run
    filesystem.create_marker(spark, f"{run.path}/_COMPLETE")


def new_run(spark: SparkSession, output: str) -> AbstractContextManager[Run]:
    """Start the next run of an output folder. It becomes visible to readers only if the block exits without error."""
    return _new_run_replacing_shards(spark, output, list_plain_shards(spark, output))


def list_complete_runs(spark: SparkSession, output: str) -> list[Run]:
    """Return the complete runs of an output folder, oldest first."""
    return [run for run in _list_runs(spark, output) if run.has("_COMPLETE")]


def list_runs_since_marker(spark: SparkSession, output: str, marker: str) -> list[Run]:
    """Return the complete runs, oldest first, starting at the latest with the `marker` file, or all if none has it."""
    runs = []
    for run in reversed(_list_runs(spark, output)):
        if run.has("_COMPLETE"):
            runs.append(run)
            if run.has(marker):
                break
    return runs[::-1]


def get_latest_run(spark: SparkSession, output: str) -> Run | None:
    return next(
        (run for run in reversed(_list_runs(spark, output)) if run.has("_COMPLETE")),
        None,
    )


def get_progress_folder(
    spark: SparkSession, output: str, start_over: bool = False
) -> str:
    """Return the checkpoint folder of a restartable job: the most recently used one, or a new, empty one."""
    attempts = [] if start_over else _list_runs(spark, f"{output}/progress")
    return (attempts[-1] if attempts else _claim_run(spark, f"{output}/progress")).path


def read_runs(runs: Sequence[Run], name: str = DATA_TABLE) -> DataFrame:
    """Read a table from several runs in a single scan, preserving the types and column order it was written with."""
    layout = runs[-1].read_json(f"{name}/{_LAYOUT_FILE}")
    schema = StructType.fromJson(layout["schema"])
    reader = (
        runs[-1].spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    )
    with batched_file_listing(runs[-1].spark):
        df = reader.parquet(
            *(filesystem.escape_glob(f"{run.path}/{name}") for run in runs)
        )
    return restore_partition_columns(df, schema.names, layout["by"])


def get_current_epoch(spark: SparkSession, folder: str) -> int:
    """Return the batch ID at which a change log was last compacted into a new subfolder, or 0 if it never was."""
    markers = filesystem.glob_names(spark, folder, f"{EPOCH_MARKER_PREFIX}*")
    return max(
        (int(marker.removeprefix(EPOCH_MARKER_PREFIX)) for marker in markers), default=0
    )


def epoch_folder(folder: str, epoch: int) -> str:
    return f"{folder}/epoch-{epoch}" if epoch else folder


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row for each key from a change log, to which a stream appends rows with their `batch_id`."""
    layout = filesystem.read_json(spark, f"{folder}/{CHANGES_LAYOUT_FILE}")
    reader = spark.read.schema(
        StructType.fromJson(layout["schema"]).add("batch_id", "long")
    )
    changes = reader.parquet(
        filesystem.escape_glob(epoch_folder(folder, get_current_epoch(spark, folder)))
    )
    latest_row = max_by(struct(*changes.drop("batch_id").columns), "batch_id").alias(
        "row"
    )
    return changes.groupBy(*layout["key"]).agg(latest_row).select("row.*")


def restore_partition_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Undo the effects of partitioning, which moves partition columns last and turns their empty strings into nulls."""
    return df.fillna("", list(by)).selectExpr(*(f"`{column}`" for column in columns))
