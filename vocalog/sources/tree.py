"""Distributed listing of arbitrarily large directory trees.

Spark's file sources collect all paths on the driver and skip empty and hidden files. This module lists breadth-first,
one job per level: tasks list directories in parallel and stage the results, whose subdirectories form the next level.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, endswith, exists, lit

from vocalog.functions import paths
from vocalog.operators.columns import union
from vocalog.session import create_small_dataframe, stage
from vocalog.sources import filesystem
from vocalog.sources.files import Folder

FOLDERS_PER_TASK = 200
FILES_PER_TASK = 1000

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, kind string, size_bytes long, error string"


@dataclass(frozen=True)
class Tree:
    """A recursive directory listing. Each row of `entries` has a `path` relative to the root and a `kind`.

    'file' entries have `size_bytes`. A 'folder' whose listing failed gets an extra 'unlisted' entry with the `error`.
    """

    folder: Folder
    entries: DataFrame
    n_files: int
    n_unlisted: int

    @property
    def unlisted(self) -> DataFrame:
        return self.entries.filter("kind = 'unlisted'").select(
            col("path").alias("folder"), "error"
        )

    def whole(self) -> "Tree":
        """Return this tree, or raise `OSError` if the listing is incomplete. For jobs that must not miss a file."""
        if self.n_unlisted:
            failure = self.unlisted.first()
            raise OSError(
                f"{self.folder.root}/{failure.folder} cannot be listed: {failure.error}"
            )
        return self

    def files(self, *suffixes: str) -> DataFrame:
        """Return `path` and `size_bytes` of non-hidden files, repartitioned evenly across the tasks that read them."""
        df = self.entries.filter(
            (col("kind") == "file") & ~paths.base_name("path").startswith(".")
        )
        if suffixes:
            df = df.filter(
                exists(lit(list(suffixes)), lambda suffix: endswith("path", suffix))
            )
        return df.select("path", "size_bytes").repartition(
            _compute_task_count(df, self.n_files, FILES_PER_TASK), "path"
        )


def list_tree(
    spark: SparkSession,
    root: str,
    max_depth: float = math.inf,
    starts: tuple[str, ...] = ("",),
) -> Tree:
    """List all entries up to `max_depth` levels below `root`, or below the relative paths in `starts`.

    A root or start path that is a file is listed as a single entry. Symlinks to directories are not followed.
    """
    folder = Folder.at(spark, root)
    if filesystem.is_file(spark, root):
        parent, name = folder.root.rsplit("/", 1)
        folder, starts = Folder(parent), (name,)
    frontier_df = create_small_dataframe(spark, "path string", zip(starts))
    n_folders = len(starts)
    levels, n_files, n_unlisted = [], 0, 0
    while not levels or (n_folders and len(levels) < max_depth):
        partitioned_df = frontier_df.repartition(
            _compute_task_count(frontier_df, n_folders, FOLDERS_PER_TASK), "path"
        )
        observation = Observation()
        counts = (
            count_if(col("kind") == kind).alias(kind)
            for kind in ("file", "folder", "unlisted")
        )
        levels.append(
            stage(
                _list_level(folder.root, partitioned_df).observe(observation, *counts)
            )
        )
        frontier_df = levels[-1].filter("kind = 'folder'").select("path")
        n_folders = observation.get["folder"]
        n_files = n_files + observation.get["file"]
        n_unlisted = n_unlisted + observation.get["unlisted"]
    return Tree(folder, union(levels), n_files, n_unlisted)


def _compute_task_count(df: DataFrame, n_rows: int, rows_per_task: int) -> int:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_rows, n_cores), math.ceil(n_rows / rows_per_task))


def _list_level(root: str, folders_df: DataFrame) -> DataFrame:
    entry_type = pa.struct(
        {
            "path": pa.string(),
            "kind": pa.string(),
            "size_bytes": pa.int64(),
            "error": pa.string(),
        }
    )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = filesystem.open_in_task(root)
        rel_paths = (path for batch in batches for path in batch["path"].to_pylist())
        for entries in batched(
            (e for path in rel_paths for e in _iter_entries(fs, root_path, path)),
            _ENTRIES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))

    return folders_df.mapInArrow(list_partition, _ENTRY_SCHEMA)


def _iter_entries(
    fs: arrow_fs.FileSystem, root_path: str, path: str
) -> Iterator[tuple]:
    full_path, prefix = (f"{root_path}/{path}", f"{path}/") if path else (root_path, "")
    try:
        if (file_info := fs.get_file_info(full_path)).is_file:
            yield path, "file", file_info.size, None
            return
        for name, size in _iter_children(fs, full_path):
            yield prefix + name, "folder" if size is None else "file", size, None
    except OSError as error:
        yield path, "unlisted", None, str(error)


def _iter_children(
    fs: arrow_fs.FileSystem, directory: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each child's name and size (None for directories). Mounted directories are listed lazily, others eagerly."""
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        for child in fs.get_file_info(arrow_fs.FileSelector(directory)):
            yield child.base_name, child.size if child.is_file else None
        return
    with os.scandir(directory) as children:
        for child in children:
            name = os.fsencode(child.name).decode(errors="replace")
            if child.is_dir(follow_symlinks=False):
                yield name, None
            elif child.is_file():
                yield name, child.stat().st_size
