"""Parquet and ORC footer metadata, read on executors at a cost independent of file size."""

import hashlib
from collections import defaultdict
from collections.abc import Collection
from typing import Literal

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import orc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vocalog.sources.files import Folder
from vocalog.sources.filesystem import escape_glob
from vocalog.sources.small_files import batched_file_listing

Format = Literal["parquet", "orc"]

_FOOTER_SCHEMA = (
    "struct<n_rows: long, layout: string, columns: array<string>, error: string>"
)


def with_footer_metadata(
    folder: Folder, files_df: DataFrame, file_format: Format = "parquet"
) -> DataFrame:
    """Add `n_rows`, `columns` and `layout` (a schema hash) for each `path`, or an `error` if its footer is unreadable."""

    def read_footer(file: pa.NativeFile) -> dict:
        try:
            if file_format == "orc":
                n_rows, schema = (orc_file := orc.ORCFile(file)).nrows, orc_file.schema
            else:
                n_rows, schema = (
                    footer := pq.read_metadata(file)
                ).num_rows, footer.schema.to_arrow_schema()
        except (OSError, pa.ArrowException) as error:
            return {"error": str(error)}
        schema_hash = hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()
        return {"n_rows": n_rows, "layout": schema_hash, "columns": schema.names}

    return files_df.withColumn(
        "footer", folder.read_each(col("path"), read_footer, _FOOTER_SCHEMA)
    ).select(*files_df.columns, "footer.*")


def find_populated_columns(
    folder: Folder, path: Column, column_names: Collection[str]
) -> Column:
    """Return the `column_names` that have non-null values in each Parquet file, based on footer null counts.

    The result is null if the statistics are inconclusive: a column has no null count, is nested, or differs in case.
    """
    lowercase_names = {name.lower() for name in column_names}

    def read_populated_columns(file: pa.NativeFile) -> list[str] | None:
        footer = pq.read_metadata(file)
        populated_columns = set()
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                name = chunk.path_in_schema
                if name.split(".")[0].lower() not in lowercase_names:
                    continue
                if (
                    name not in column_names
                    or chunk.statistics is None
                    or not chunk.statistics.has_null_count
                ):
                    return None
                if chunk.statistics.null_count < row_group.num_rows:
                    populated_columns.add(name)
        return sorted(populated_columns)

    return folder.read_each(path, read_populated_columns, "array<string>")


def read_grouped_by_schema(
    folder: Folder, files_df: DataFrame, file_format: Format = "parquet"
) -> dict[str, DataFrame]:
    """Return one DataFrame per schema hash (`layout`), so that no file is coerced to another file's schema.

    Spark plans file scans on the driver, so the paths must be collected here.
    """
    patterns_by_schema = defaultdict(list)
    for schema_hash, path in sorted(set(files_df.select("layout", "path").collect())):
        patterns_by_schema[schema_hash].append(escape_glob(f"{folder.root}/{path}"))
    with batched_file_listing(files_df.sparkSession):
        return {
            schema_hash: files_df.sparkSession.read.format(file_format).load(patterns)
            for schema_hash, patterns in patterns_by_schema.items()
        }
