"""A corpus table that stores audio once, bucketed by key, alongside any number of metadata sets.

    corpus/run-000001/data/                          the clips with their audio
    corpus/run-000001/additions/run-000001/data/     appended clips, with the same bucketing
    corpus/run-000001/sets/scores/run-000002/data/   the current version of one set, with the same bucketing

Spark joins identically bucketed tables bucket by bucket. Each task builds a hash table from its bucket of each set and
probes it with the audio rows, so the audio is never shuffled or sorted, however large the sets are. The bucket spec is
stored next to the data, and tables are only registered in Spark's catalog while being written or opened, so no
metastore is needed.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from vocalog.operators.columns import quoted
from vocalog.session import PORTABLE_TIMESTAMPS_CONF, defaults
from vocalog.sources import filesystem
from vocalog.sources.outputs import DATA_TABLE, Run, list_complete_runs, get_latest_run

BUCKETS_FILE = "_buckets.json"
ABSENT = "absent"


@dataclass(frozen=True)
class BucketSpec:
    key: str
    number: int

    def write(self, run: Run, df: DataFrame) -> None:
        """Write the run's table with one file per bucket."""
        location = filesystem.qualify_path(run.spark, f"{run.path}/{DATA_TABLE}")
        writer = df.repartition(self.number, self.key).write.bucketBy(
            self.number, self.key
        )
        with _temp_table_name(run.spark) as table_name, defaults(
            run.spark, PORTABLE_TIMESTAMPS_CONF
        ):
            # Spark resolves the table after writing it and would treat brackets in the path as a glob pattern.
            writer.option("__globPaths__", False).saveAsTable(
                table_name, format="parquet", path=location
            )
        run.note_layout(df)
        run.write_json(BUCKETS_FILE, vars(self))

    def read(self, run: Run, additions: Sequence[Run] = ()) -> DataFrame:
        """Read the run's table and the `additions` nested under its folder in a single bucketed scan."""
        table_paths = ",".join(
            f"{part.path}/{DATA_TABLE}".removeprefix(f"{run.path}/")
            for part in (run, *additions)
        )
        root = filesystem.escape_glob(filesystem.qualify_path(run.spark, run.path))
        location = f"{root}/{{{table_paths}}}" if additions else f"{root}/{table_paths}"
        with _temp_table_name(run.spark) as table_name:
            create_sql = (
                f"CREATE TABLE {table_name} ({run.read().schema.toDDL()}) USING parquet"
            )
            bucket_clause = (
                f"CLUSTERED BY ({quoted(self.key)}) INTO {self.number} BUCKETS"
            )
            run.spark.sql(
                f"{create_sql} {bucket_clause} LOCATION :location",
                {"location": location},
            )
            return run.spark.table(table_name)


@dataclass(frozen=True)
class AudioTable:
    run: Run
    buckets: BucketSpec

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "AudioTable":
        run = get_latest_run(spark, path)
        if run is None or not run.has(BUCKETS_FILE):
            raise FileNotFoundError(f"No audio table has been stored in {path}")
        return cls(run, BucketSpec(**run.read_json(BUCKETS_FILE)))

    @property
    def additions_folder(self) -> str:
        return f"{self.run.path}/additions"

    def clips(self) -> DataFrame:
        return self.buckets.read(
            self.run, list_complete_runs(self.run.spark, self.additions_folder)
        )

    def version(self) -> list[Run]:
        """Return the runs that make up the current table. The list changes with every append or merge."""
        return [
            self.run,
            *list_complete_runs(self.run.spark, self.additions_folder),
            *self._set_runs().values(),
        ]

    def folder_of(self, set_name: str) -> str:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", set_name):
            raise ValueError(
                f"A set's name is made of small letters, digits and underscores, unlike {set_name!r}"
            )
        return f"{self.run.path}/sets/{set_name}"

    def sets(self) -> dict[str, DataFrame]:
        """Return the current version of each metadata set, ordered by name."""
        return {name: self.buckets.read(run) for name, run in self._set_runs().items()}

    def _set_runs(self) -> dict[str, Run]:
        spark = self.run.spark
        set_names = filesystem.glob_names(spark, f"{self.run.path}/sets", "[a-z]*")
        return {
            name: run
            for name in set_names
            if (run := get_latest_run(spark, self.folder_of(name)))
        }

    def read(self) -> DataFrame:
        """Left-join the clips with every metadata set. A column named after each set indicates membership."""
        df = self.clips()
        for set_name, metadata_df in self.sets().items():
            df = df.join(metadata_df.hint("shuffle_hash"), self.buckets.key, "left")
            df = df.withColumn(set_name, coalesce(set_name, lit(ABSENT)))
        return df


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are kept."""
    table_name = f"vocalog_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
