"""Readers for plain files: text as numbered lines and audio as binary content."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vocalog.functions import paths, wav
from vocalog.operators.ranking import with_position
from vocalog.sources import filesystem
from vocalog.sources.filesystem import open_in_task

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_URI_SCHEME_PATTERN = re.compile(r"\A[^:/]*:/*")
_STORE_PREFIX_PATTERN = re.compile(r"file:(?://)?(?=/)|[a-z][a-z0-9+.-]*://[^/]*")


@dataclass(frozen=True)
class Folder:
    """Direct file access by path on executors, avoiding unnecessary listings, joins and reads.

    Relative paths resolve against `root`, absolute paths use the same filesystem, and URIs are used as is.
    """

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Folder":
        return cls(filesystem.qualify_path(spark, root).rstrip("/"))

    def content(self, path: Column) -> Column:
        """Return each file's bytes, or null if the file is missing."""
        return self.read_each(path, lambda file: file.read(), "binary")

    def layout(self, path: Column) -> Column:
        """Return a struct with the WAV `layout` parsed from each file's chunk headers, or null if the file is missing."""

        def read_wav_layout(file: pa.NativeFile) -> tuple:
            layout = wav.read_layout(FileBytes(file))
            return (layout and layout[:3],)

        return self.read_each(
            path, read_wav_layout, f"struct<layout: {wav.LAYOUT_SCHEMA}>"
        )

    def version(self, path: Column) -> Column:
        """Return each file's size and modification time without opening it, or null if the file is missing."""
        return self._visit(
            path,
            lambda fs, file_info: (file_info.size, file_info.mtime_ns),
            "struct<size: long, time: long>",
        )

    def read_each(
        self, path: Column, read_fn: Callable[[pa.NativeFile], object], return_type: str
    ) -> Column:
        """Open each file and apply `read_fn`, returning a `return_type` column that is null for missing files."""

        def open_and_read(
            fs: arrow_fs.FileSystem, file_info: arrow_fs.FileInfo
        ) -> object:
            with fs.open_input_file(file_info.path) as file:
                return read_fn(file)

        return self._visit(path, open_and_read, return_type)

    def scanned_file(self) -> Column:
        """Return each row's source file path relative to `root`, for a scan of files under this folder."""
        fs_path = regexp_replace(
            paths.percent_decode(col("_metadata.file_path")),
            _URI_SCHEME_PATTERN.pattern,
            "",
        )
        return substr(
            fs_path, lit(len(_URI_SCHEME_PATTERN.sub("", f"{self.root}/")) + 1)
        )

    def _visit(
        self, path: Column, visit_fn: Callable[..., object], return_type: str
    ) -> Column:
        root = self.root
        arrow_type = to_arrow_type(DataType.fromDDL(return_type))
        root_prefix = _STORE_PREFIX_PATTERN.match(f"{root}/")[0]

        @arrow_udf(return_type)
        def visit_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_filesystem = cache(open_in_task)

            def visit_file(file_path: str) -> object:
                if not _STORE_PREFIX_PATTERN.match(file_path):
                    file_path = (
                        root_prefix + file_path
                        if file_path.startswith("/")
                        else f"{root}/{file_path}"
                    )
                prefix = _STORE_PREFIX_PATTERN.match(file_path)[0]
                fs, fs_root = get_filesystem(f"{prefix}/")
                file_info = fs.get_file_info(
                    fs_root.rstrip("/") + file_path.removeprefix(prefix)
                )
                return visit_fn(fs, file_info) if file_info.is_file else None

            for batch in batches:
                yield pa.array(
                    [
                        visit_file(file_path) if file_path else None
                        for file_path in batch.to_pylist()
                    ],
                    arrow_type,
                )

        # Mark as nondeterministic, or Catalyst copies the UDF into every filter on its result and rereads the files.
        return visit_files.asNondeterministic()(path)


@dataclass(frozen=True)
class FileBytes:
    """An open file that can be sliced like bytes, reading only the requested range."""

    file: pa.NativeFile

    def __len__(self) -> int:
        return self.file.size()

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(len(self))
        return self.file.read_at(stop - start, start)


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read a text file, or a folder of them recursively, as rows of `path`, `line_no` (1-based) and `line`.

    Large files are read in parallel blocks, and line numbers are derived from the block order.
    """
    lines_df = spark.read.text(
        filesystem.escape_glob(path), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    block_lines_df = lines_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("within_block"),
        col("value").alias("line"),
    )
    numbered_df = with_position(block_lines_df, ["path"], ["block", "within_block"])
    return numbered_df.select(
        "path", (col("position") + 1).cast("int").alias("line_no"), "line"
    )


def read_audio_files(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Recursively read files as `path` (relative to `root`), `modified_at` and `content`, optionally as a stream.

    Spark's file source skips empty and hidden files.
    """
    reader = (
        (spark.readStream if stream else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.option("recursiveFileLookup", True).load(
        filesystem.escape_glob(root)
    )
    prefix = filesystem.qualify_path(spark, root).rstrip("/") + "/"
    relative_path = substr("path", lit(len(prefix) + 1))
    return files_df.select(
        relative_path.alias("path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def read_checkpoint_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files in per-shard subfolders as `shard`, `file_name` and `content`."""
    files_df = spark.read.format("binaryFile").load(
        f"{filesystem.escape_glob(root)}/*/*"
    )
    shard_stem = paths.strip_suffix(
        element_at(split("path", "/"), -2), paths.SHARD_SUFFIX
    )
    return files_df.select(
        concat(shard_stem, lit(paths.SHARD_SUFFIX)).alias("shard"),
        paths.base_name("path").alias("file_name"),
        col("content").cast("string"),
    )
