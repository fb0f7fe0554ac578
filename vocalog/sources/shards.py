"""Folders whose shards are versioned and updated individually.

An update is a run containing only the shards it changed, plus a manifest of every shard's current files:

    corpus/a.parquet, corpus/b.parquet                   version 1 of both
    corpus/run-000001/shards/0/shard=b.parquet/...       version 2 of b
    corpus/run-000001/manifest/                          a at version 1, b at version 2

The manifest takes effect only once its run is complete, so an interrupted update changes nothing. Each shard keeps its
own schema. A plain shard that is added or replaced later restarts at version 1, even if it arrives during an update.
If two updates run concurrently, the one that finishes later fails.
"""

import dataclasses
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    exists,
    isnull,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from vocalog.functions import paths
from vocalog.functions.literals import nested_literal
from vocalog.operators.columns import union, union_coercing_to_string
from vocalog.operators.joins import SizedTable, lookup_join, measured
from vocalog.operators.layout import sort_for_write
from vocalog.session import materialize, materialize_and_sum
from vocalog.sources.files import Folder
from vocalog.sources.footers import (
    find_populated_columns,
    read_grouped_by_schema,
    with_footer_metadata,
)
from vocalog.sources.outputs import DATA_TABLE, FolderSnapshot, Run
from vocalog.sources.tree import list_tree

DEFAULT_SPLIT = "train"
MANIFEST = "manifest"
# Struct column with a row's `shard`, `split` and `position`, independent of any stored columns with the same names.
POSITION_COLUMN = "_place"

_FILE_COLUMNS = ["path", "n_rows", "layout", "columns"]
# Zero-based row index across all shards that share a layout.
_LAYOUT_RANK_COLUMN = "_layout_rank"


@dataclasses.dataclass(frozen=True)
class ShardFolder:
    """The current `files` of a folder: `shard`, `split`, `version`, `path`, `n_rows`, `layout` and `columns`."""

    folder: Folder
    state: FolderSnapshot
    files: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShardFolder":
        """Open a folder of plain shards or splits, or a job output partitioned by shard, including any updates."""
        folder = Folder.at(spark, path)
        snapshot = FolderSnapshot.of(spark, path)
        run, listings = snapshot.run, []
        if run and run.has(MANIFEST):
            listings.append(run.read(MANIFEST))
        elif run:
            if run.folders() != ["shard"]:
                raise ValueError(
                    f"{path} is not stored by shard, so its shards cannot be updated singly"
                )
            run_files = _list_partitioned_files(
                spark, folder, f"{run.name}/{DATA_TABLE}"
            )
            listings.append(
                run_files.withColumns({"split": lit(DEFAULT_SPLIT), "version": lit(1)})
            )
        if shard_names := snapshot.current_shards():
            plain_files = _list_plain_shard_files(spark, folder, tuple(shard_names))
            listings = [
                *(
                    listing.join(plain_files, "shard", "left_anti")
                    for listing in listings
                ),
                plain_files,
            ]
        if not listings:
            raise FileNotFoundError(f"No Parquet file in {path}")
        return cls(
            folder,
            snapshot,
            union(listings).select("shard", "split", "version", *_FILE_COLUMNS),
        )

    @cached_property
    def parts(self) -> dict[str, DataFrame]:
        """One DataFrame per layout, containing the rows as stored plus `POSITION_COLUMN`."""
        return self._parts()

    def _parts(self, ranked: bool = False) -> dict[str, DataFrame]:
        def get_row_offset(partition_column: str) -> Column:
            window = Window.partitionBy(partition_column).orderBy(
                "shard", length("path"), "path"
            )
            return F.sum("n_rows").over(window) - col("n_rows")

        start_position = struct(
            "shard", "split", get_row_offset("shard").alias("position")
        ).alias(POSITION_COLUMN)
        # This window processes one row per file, which is no more than the driver already holds to plan the scan.
        rank_columns = (
            [get_row_offset("layout").alias(_LAYOUT_RANK_COLUMN)] if ranked else []
        )
        file_offsets = measured(
            self.files.filter("n_rows > 0").select(
                col("path").alias("_file"), start_position, *rank_columns
            )
        )

        def add_position_columns(df: DataFrame) -> DataFrame:
            indexed_df = df.withColumns(
                {
                    "_file": self.folder.scanned_file(),
                    "_row": col("_metadata.row_index"),
                }
            )
            position = col(POSITION_COLUMN).withField(
                "position", col(POSITION_COLUMN)["position"] + col("_row")
            )
            columns = (
                {
                    POSITION_COLUMN: position,
                    _LAYOUT_RANK_COLUMN: col(_LAYOUT_RANK_COLUMN) + col("_row"),
                }
                if ranked
                else {POSITION_COLUMN: position}
            )
            return (
                lookup_join(indexed_df, file_offsets, ["_file"], spread_by="_row")
                .withColumns(columns)
                .drop("_file", "_row")
            )

        return {
            layout: add_position_columns(df)
            for layout, df in read_grouped_by_schema(self.folder, self.files).items()
        }

    def read(self) -> DataFrame:
        """Read all current rows into a unified schema, with `POSITION_COLUMN`.

        Adds `shard`, `split` and `row_no` where absent. Other missing columns are filled with nulls, and a column that
        is a string in any shard is coerced to string in all of them.
        """
        position = col(POSITION_COLUMN)
        lineage_columns = {
            "shard": position["shard"],
            "split": position["split"],
            "row_no": position["position"].cast("int"),
        }
        fallback_df = self.files.select(
            struct("shard", "split", col("n_rows").alias("position")).alias(
                POSITION_COLUMN
            )
        )
        dfs = list(self.parts.values()) or [fallback_df]
        missing_columns = [
            {
                name: value
                for name, value in lineage_columns.items()
                if name not in df.columns
            }
            for df in dfs
        ]
        return union_coercing_to_string(
            [df.withColumns(columns) for df, columns in zip(dfs, missing_columns)]
        )

    def filled(self, columns: Sequence[str]) -> DataFrame | None:
        """Return each non-empty file's `shard` and a flag for each of `columns`: true if it has any value, else null.

        Only footers are read. Returns None if any footer is inconclusive or a file has its own `shard` column.
        """
        has_shard_column = exists("columns", lambda name: lower(name) == "shard")
        populated_columns = when(
            ~has_shard_column, find_populated_columns(self.folder, col("path"), columns)
        ).alias("filled")
        files = self.files.filter("n_rows > 0").select("shard", populated_columns)
        files, n_unknown = materialize_and_sum(files, isnull("filled").cast("int"))
        flags = (
            when(array_contains("filled", name), True).alias(name) for name in columns
        )
        return None if n_unknown else files.select("shard", *flags)

    def sparing(self, excluded_shards: SizedTable) -> "ShardFolder":
        """Return a copy with the files of `excluded_shards` pruned, for readers that filter out their rows anyway.

        The smallest file of each layout is always retained, so that `read` returns the same schema.
        """
        smallest_files = (
            self.files.groupBy("layout")
            .agg(min_by(struct("*"), "n_rows").alias("file"))
            .select("file.*")
        )
        included_files = lookup_join(
            self.files, excluded_shards, ["shard"], "left_anti", spread_by="path"
        )
        schema_samples = lookup_join(
            smallest_files, excluded_shards, ["shard"], "left_semi", spread_by="path"
        )
        return dataclasses.replace(
            self, files=materialize(included_files.unionByName(schema_samples))
        )

    def versions(self) -> DataFrame:
        """Return one row per `shard`, with its `version`, `n_rows` and stored `columns`."""
        aggregations = {
            "version": F.max("version"),
            "n_rows": F.sum("n_rows"),
            "columns": F.max("columns"),
        }
        return self.files.groupBy("shard").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    def replace(
        self,
        run: Run,
        target_shards: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> "ShardFolder":
        """Write the next version of `target_shards` to the run, and list their old files in the `superseded` report.

        `transform` receives the rows of the target shards, one layout at a time, and must preserve `POSITION_COLUMN`.
        If it also preserves `_layout_rank`, a large update reads the rows only once. Files of other shards are not
        opened. Create the run with `state.next_run`.
        """
        target_shards = materialize(target_shards.select("shard").distinct())
        superseded = ShardFolder(
            self.folder,
            self.state,
            materialize(self.files.join(target_shards, "shard", "left_semi")),
        )
        parts = superseded._parts(ranked=True)
        row_counts = dict(superseded.files.groupBy("layout").sum("n_rows").collect())
        for layout_index, (layout, source_df) in enumerate(parts.items()):
            df = transform(source_df)
            partition_column = "shard_name" if "shard" in df.columns else "shard"
            sort_column, n_ranks = (
                (_LAYOUT_RANK_COLUMN, row_counts[layout])
                if _LAYOUT_RANK_COLUMN in df.columns
                else (f"{POSITION_COLUMN}.position", 0)
            )
            sorted_df = sort_for_write(
                df.withColumn(partition_column, col(POSITION_COLUMN)["shard"]),
                partition_column,
                sort_column,
                n_rows=n_ranks,
            )
            run.write(
                sorted_df.drop(POSITION_COLUMN, _LAYOUT_RANK_COLUMN),
                by=[partition_column],
                name=f"shards/{layout_index}",
            )
            # An empty shard produces no partition file, so write an empty table to preserve its schema.
            run.write(
                df.drop(POSITION_COLUMN, _LAYOUT_RANK_COLUMN).limit(0),
                name=f"shards/{layout_index}-empty",
            )
        unchanged_files = self.files.join(target_shards, "shard", "left_anti")
        run.write(
            (
                unchanged_files.unionByName(superseded._successors(run, list(parts)))
                if parts
                else unchanged_files
            ),
            name=MANIFEST,
        )
        run.write_report(
            "superseded", superseded.files.select("shard", "version", "path")
        )
        return ShardFolder(
            self.folder, dataclasses.replace(self.state, run=run), run.read(MANIFEST)
        )

    def _successors(self, run: Run, layouts: list[str]) -> DataFrame:
        run_files = _list_partitioned_files(
            run.spark, self.folder, f"{run.name}/shards"
        )
        layout_index = regexp_extract("path", "/shards/([0-9]+)", 1).cast("int")
        empty_files = run_files.filter(isnull("shard")).select(
            nested_literal(layouts, "array<string>")[layout_index], *_FILE_COLUMNS
        )
        shards = self.files.groupBy("shard", "split").agg(
            (F.max("version") + 1).alias("version"), F.min("layout").alias("old_layout")
        )
        empty_shards = shards.join(run_files, "shard", "left_anti").join(
            empty_files.toDF("old_layout", *_FILE_COLUMNS), "old_layout"
        )
        return (
            shards.join(run_files, "shard").unionByName(empty_shards).drop("old_layout")
        )


def _list_files_under(
    spark: SparkSession, folder: Folder, start_paths: tuple[str, ...]
) -> DataFrame:
    listed_files = (
        list_tree(spark, folder.root, starts=start_paths)
        .whole()
        .files(paths.SHARD_SUFFIX)
    )
    files = with_footer_metadata(
        folder, listed_files.filter(~col("path").contains("/_temporary/"))
    )
    files, n_unreadable = materialize_and_sum(files, isnull("layout").cast("int"))
    if n_unreadable:
        unreadable_file = files.filter(isnull("layout")).first()
        raise OSError(
            f"{folder.root}/{unreadable_file.path} cannot be read: {unreadable_file.error}"
        )
    return files.select(*_FILE_COLUMNS)


def _list_plain_shard_files(
    spark: SparkSession, folder: Folder, shard_names: tuple[str, ...]
) -> DataFrame:
    """List the files of plain shards. Each shard is a file or a folder, at the top level or in a split's subfolder."""
    has_split_folders = "/" in shard_names[0]
    shard = F.replace(
        substring_index("path", "/", 1 + has_split_folders), lit("/"), lit("-")
    )
    split = substring_index("path", "/", 1) if has_split_folders else lit(DEFAULT_SPLIT)
    return _list_files_under(spark, folder, shard_names).withColumns(
        {"shard": shard, "split": split, "version": lit(1)}
    )


def _list_partitioned_files(
    spark: SparkSession, folder: Folder, table: str
) -> DataFrame:
    """List the files of a table that Spark partitioned by `shard`."""
    partition_value = nullif(regexp_extract("path", r"=([^/]*)/[^/]*\z", 1), lit(""))
    return _list_files_under(spark, folder, (table,)).withColumn(
        "shard", paths.percent_decode(partition_value)
    )
