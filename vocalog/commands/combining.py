"""Commands that combine a corpus with other tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from vocalog.commands.inputs import ROSTER_FORMATS
from vocalog.operators.columns import UnionSource, union_sources
from vocalog.plans import combine
from vocalog.sources.datasets import read_dataset, with_split_position
from vocalog.sources.files import read_lines
from vocalog.sources.outputs import new_run


def unite(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    new_names: dict[str, dict[str, str]] | None = None,
) -> None:
    """Union corpora under a common schema. `new_names` maps each source to its column renames."""
    union_inputs = [
        UnionSource(path, read_dataset(spark, path), (new_names or {}).get(path, {}))
        for path in sources
    ]
    with new_run(spark, output) as run:
        run.write(union_sources(union_inputs), by=["split"])


def attach_file_names(
    spark: SparkSession, first: str, second: str, output: str, column: str = "file_name"
) -> None:
    """Copy a column from one directory's shards to another's by row position. `output` may equal `second`."""
    combine.attach_file_names(
        read_dataset(spark, first), read_dataset(spark, second), output, column
    )


def merge(
    spark: SparkSession,
    source: str,
    metadata: str,
    output: str,
    key: str | None = None,
    id_column: str = "sample_id",
    drop: Sequence[str] = (),
    strict: bool = False,
) -> None:
    """Join a dataset with its separately stored metadata and validate that their IDs match.

    `key` is the join key. If omitted, rows are joined by their position within the split.
    """
    source_df = read_dataset(spark, source)
    metadata_df = read_dataset(spark, metadata)
    if key is None:
        key = "split_position"
        source_df = with_split_position(source_df, key)
        metadata_df = with_split_position(metadata_df, key)
    lineage_cols = ["corpus", "split", "shard", "row_no"]
    combine.merge_with_metadata(
        source_df,
        metadata_df,
        output,
        key=key,
        id_column=id_column,
        drop=[*lineage_cols, *drop],
        strict=strict,
    )


def add_gender(
    spark: SparkSession,
    source: str,
    rosters: str,
    layout: Literal["piped", "tabbed"],
    output: str,
    strict: bool = False,
) -> None:
    """Add each speaker's gender from roster files."""
    df = read_dataset(spark, source)
    roster_lines_df = read_lines(spark, rosters)
    combine.add_gender(
        df, roster_lines_df, ROSTER_FORMATS[layout], output, strict=strict
    )


def rename_speaker_shards(spark: SparkSession, source: str, output: str) -> None:
    """Bring per-speaker shards to the names `<number>_<name>` that describe-speakers needs."""
    combine.rename_speaker_shards(read_dataset(spark, source), output)


def upsert(
    spark: SparkSession, delivery: str, table: str, snapshot: str | None = None
) -> None:
    """Upsert a batch of annotations into a table and optionally export a snapshot of its current state."""
    combine.upsert_annotations(read_dataset(spark, delivery, "utt_id"), table)
    if snapshot:
        with new_run(spark, snapshot) as run:
            run.write(combine.read_latest_annotations(spark, table), by=["split"])
