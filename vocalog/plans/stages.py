"""Resumable pipelines: a restart continues after the last stage whose output is still valid."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json, xxhash64
from pyspark.sql.types import AtomicType, BinaryType

from vocalog.sources.filesystem import create_marker, escape_glob
from vocalog.sources.outputs import get_latest_run


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. `run` processes the previous stage's rows and writes the result to a folder.

    `inputs` are the other tables and settings it depends on. Set `reads_back` if `run` returns the table it wrote,
    to avoid listing its folders a second time.
    """

    name: str
    run: Callable[[DataFrame, str], object]
    inputs: Sequence[object] = ()
    reads_back: bool = False


def run_stages(rows: DataFrame, stages: Sequence[Stage], output: str) -> DataFrame:
    """Run the stages in order, each in its own subfolder of `output`, and return the last stage's table.

    A completed run is marked with a digest of all its inputs and is reused while that digest matches. If the data or
    settings change, the stage and all downstream stages are rerun.
    """
    spark = rows.sparkSession
    upstream_fingerprint = fingerprint(rows)
    for stage in stages:
        folder = f"{output}/{stage.name}"
        marker = (
            "_INPUTS-"
            + hashlib.sha256(
                repr([upstream_fingerprint, *map(fingerprint, stage.inputs)]).encode()
            ).hexdigest()
        )
        run = get_latest_run(spark, folder)
        if run is None or not run.has(marker):
            result = stage.run(rows, folder)
            run = get_latest_run(spark, folder)
            create_marker(spark, f"{run.path}/{marker}")
            rows = result if stage.reads_back else run.read()
        else:
            rows = run.read()
        upstream_fingerprint = marker, run.name
    return rows


def fingerprint(value: object) -> object:
    """Return a fingerprint of a setting or DataFrame for change detection.

    A setting is represented by its `identity` attribute, if any, or by itself. DataFrames are hashed by content, but
    file-backed binary and nested columns (audio and frames) use file sizes and modification times instead.
    """
    if not isinstance(value, DataFrame):
        return getattr(value, "identity", value)
    scalar_fields = [
        f
        for f in value.schema
        if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, BinaryType)
    ]
    files = value.inputFiles() if len(scalar_fields) < len(value.columns) else []
    if not files:
        return value.dtypes, _compute_content_hash(value)
    file_metadata = value.sparkSession.read.format("binaryFile").load(
        [escape_glob(unquote(file)) for file in files]
    )
    scalar_rows = value.select(*(f"`{field.name}`" for field in scalar_fields))
    return (
        value.dtypes,
        _compute_content_hash(scalar_rows),
        _compute_content_hash(file_metadata.select("length", "modificationTime")),
    )


def _compute_content_hash(rows: DataFrame) -> object:
    columns = (
        to_json(f"`{name}`") if "map<" in dtype else col(f"`{name}`")
        for name, dtype in rows.dtypes
    )
    return (
        rows.select(xxhash64(*columns).cast("decimal(20)").alias("hash"))
        .agg(F.sum("hash"))
        .first()[0]
    )
