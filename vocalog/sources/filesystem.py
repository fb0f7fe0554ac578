"""File and folder helpers for any filesystem Spark supports. Nothing here deletes or overwrites."""

import json
import uuid
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_STORES_WITH_ATOMIC_WRITES = ("s3", "gcs", "abfs")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\[]{}*?" else char for char in path)


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    return sorted(
        status.getPath().getName() for status in _glob_statuses(spark, folder, pattern)
    )


def glob_versions(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, list[int]]:
    """Return the size and modification time of each match, keyed by its path relative to `folder`."""
    depth = pattern.count("/") + 1
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): [
            status.getLen(),
            status.getModificationTime(),
        ]
        for status in _glob_statuses(spark, folder, pattern)
    }


def glob_exists(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob_statuses(spark, folder, pattern)) > 0


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=1, ensure_ascii=False).encode("utf-8"))
    finally:
        stream.close()


def open_in_task(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `qualify_path` result to a PyArrow filesystem and path, as Python workers cannot use Hadoop classes."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def write_atomically(fs: arrow_fs.FileSystem, path: str, content: pa.Buffer) -> None:
    """Write a file atomically from within a task."""
    has_atomic_writes = fs.type_name in _STORES_WITH_ATOMIC_WRITES
    write_path = (
        path
        if has_atomic_writes
        else f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}.part"
    )
    with fs.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not has_atomic_writes:
        fs.move(write_path, path)
