"""Readers for Parquet corpora: a single file, a folder of shards, a folder of splits, or a job's output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    shiftleft,
    struct,
)

from vocalog.functions import paths
from vocalog.operators.columns import rename, split_names, union_coercing_to_string
from vocalog.operators.joins import lookup_join
from vocalog.operators.ranking import with_position, with_running_total
from vocalog.session import defaults, materialize
from vocalog.sources import filesystem
from vocalog.sources.audio_table import BUCKETS_FILE, AudioTable
from vocalog.sources.footers import with_footer_metadata
from vocalog.sources.outputs import (
    CHANGES_LAYOUT_FILE,
    Run,
    get_latest_run,
    list_plain_shards,
    read_changes,
)
from vocalog.sources.shards import DEFAULT_SPLIT, MANIFEST, POSITION_COLUMN, ShardFolder
from vocalog.sources.small_files import batched_file_listing
from vocalog.sources.tree import list_tree

_ROW_ID_COLUMNS = {"utt_id", "clip_id"}
_SPLIT_FOLDER_PATTERN = "[^/]*/"
_PARTITION_FOLDERS_PATTERN = "(?:[^/]*=[^/]*/)*"


def with_source_columns(
    df: DataFrame, corpus: str, subfolder_pattern: str = ""
) -> DataFrame:
    """Add any missing `corpus`, `split`, `shard` and `row_no` columns based on each row's source location.

    Subfolders often reuse file names, so those matching `subfolder_pattern` are included in the shard name.
    """
    relative_path = paths.percent_decode(
        regexp_extract("_metadata.file_path", rf"/({subfolder_pattern}[^/]*)\z", 1)
    )
    segments = F.split(regexp_replace(relative_path, "[^/=]*=(?=[^/]*/)", ""), "/")
    shard = array_join(segments, "-")
    split = (
        segments[0]
        if subfolder_pattern == _SPLIT_FOLDER_PATTERN
        else lit(DEFAULT_SPLIT)
    )
    row_no = col("_metadata.row_index").cast("int")
    source_columns = {
        "corpus": lit(corpus),
        "split": split,
        "shard": shard,
        "row_no": row_no,
    }
    enriched_df = df.withColumns(
        {
            name: value
            for name, value in source_columns.items()
            if name not in df.columns
        }
    )
    return enriched_df.withColumnRenamed("si-sdr", "si_sdr")


def _read_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read Parquet shards, merging their schemas and skipping Spark's unnecessary, noisy streaming metadata lookup."""
    with defaults(
        spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
    ), batched_file_listing(spark):
        return spark.read.option("mergeSchema", True).parquet(*patterns)


def corpus_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")


def with_row_id(
    df: DataFrame, id_column: str, leading_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a unique row ID, if missing, ordered by `leading_keys`, shard name and position within the shard."""
    if id_column in df.columns:
        return df
    shard_keys = [*leading_keys, "shard"]
    shards_df = with_position(
        df.select(*shard_keys).distinct(), [], shard_keys
    ).withColumnRenamed("position", "_shard_no")
    row_id = shiftleft("_shard_no", 32) + col("row_no")
    return (
        lookup_join(df, shards_df, shard_keys, spread_by="row_no")
        .withColumn(id_column, row_id)
        .drop("_shard_no")
    )


def with_split_position(df: DataFrame, output_column: str) -> DataFrame:
    """Add a struct of each row's split and its position within that split, ordering shards by name."""
    offsets_df = with_running_total(
        df.groupBy("split", "shard").count(), ["split"], ["shard"], col("count")
    )
    joined_df = lookup_join(
        df,
        offsets_df.select("split", "shard", "weight_before"),
        ["split", "shard"],
        spread_by="row_no",
    )
    position = (col("weight_before") + col("row_no")).alias("position")
    return joined_df.withColumn(output_column, struct("split", position)).drop(
        "weight_before"
    )


def _merge_newer_shards(
    run_df: DataFrame, folder: str, shard_paths: Sequence[str]
) -> DataFrame:
    """Upsert plain shards written after the folder's run, replacing the run's rows for those shards.

    Row ID columns missing from the newer shards are dropped so that IDs can be regenerated across all rows.
    """
    raw_df = _read_files(
        run_df.sparkSession,
        *(filesystem.escape_glob(f"{folder}/{path}") for path in shard_paths),
    )
    newer_df = with_source_columns(
        raw_df,
        corpus_name(folder),
        _SPLIT_FOLDER_PATTERN if "/" in shard_paths[0] else "",
    )
    unchanged_df = lookup_join(
        run_df,
        newer_df.select("shard").distinct(),
        ["shard"],
        "left_anti",
        spread_by="row_no",
    )
    return union_coercing_to_string(
        [unchanged_df.drop(*_ROW_ID_COLUMNS.difference(newer_df.columns)), newer_df]
    )


def _read_output(run: Run, folder: str) -> DataFrame:
    """Read a folder's current rows. Its latest run may be an audio table, an incremental shard update or a full table."""
    if run.has(BUCKETS_FILE):
        return AudioTable.open(run.spark, folder).read()
    if run.has(MANIFEST):
        shards = ShardFolder.open(run.spark, folder)
        partial_id_columns = (
            name
            for name in _ROW_ID_COLUMNS
            if any(name not in part.columns for part in shards.parts.values())
        )
        return with_source_columns(
            shards.read().drop(POSITION_COLUMN, *partial_id_columns),
            corpus_name(folder),
        )
    df = with_source_columns(
        run.read(), corpus_name(folder), _PARTITION_FOLDERS_PATTERN
    )
    newer_shards = run.later_shards(list_plain_shards(run.spark, folder))
    return _merge_newer_shards(df, folder, newer_shards) if newer_shards else df


def read_dataset(
    spark: SparkSession,
    path: str,
    id_column: str | None = None,
    splits: str | Sequence[str] | None = None,
    new_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a corpus with the columns `corpus`, `split`, `shard`, `row_no` and an optional row ID in `id_column`.

    Fails if there are no Parquet files or if any is unreadable. `splits` selects splits by name, and
    `new_names` maps source column names to the names the jobs expect.
    """
    pattern = filesystem.escape_glob(path)
    corpus = corpus_name(path)
    if filesystem.is_file(spark, path):
        df = with_source_columns(_read_files(spark, pattern), corpus)
    elif filesystem.exists(spark, f"{path}/{CHANGES_LAYOUT_FILE}"):
        # Streaming aggregates are not a corpus, so they get no source columns.
        df = read_changes(spark, path)
    elif run := get_latest_run(spark, path):
        df = _read_output(run, path)
    elif filesystem.exists(spark, f"{path}/_spark_metadata"):
        # Streaming file sink output: only its metadata log identifies the committed files.
        df = with_source_columns(
            spark.read.parquet(path), corpus, _PARTITION_FOLDERS_PATTERN
        )
    elif filesystem.glob_exists(spark, path, "*.parquet"):
        df = with_source_columns(_read_files(spark, f"{pattern}/*.parquet"), corpus)
    elif filesystem.glob_exists(spark, path, "*/*.parquet"):
        df = with_source_columns(
            _read_files(spark, f"{pattern}/*/*.parquet"), corpus, _SPLIT_FOLDER_PATTERN
        )
    else:
        raise FileNotFoundError(f"No Parquet file in {path}")
    df = rename(df, new_names or {})
    df = with_row_id(df, id_column) if id_column else df
    return df if splits is None else select_splits(df, splits)


def select_splits(df: DataFrame, splits: str | Sequence[str]) -> DataFrame:
    return df.filter(col("split").isin(split_names(splits)))


def inspect_shards(spark: SparkSession, folder: str) -> DataFrame:
    """List each Parquet file in a folder with its `n_rows`, or an `error` if it is unreadable.

    Executors list the folder and read only the footers, so the cost is independent of file size.
    """
    tree = list_tree(spark, folder, max_depth=1)
    files_df = with_footer_metadata(
        tree.folder, tree.files(paths.SHARD_SUFFIX)
    ).withColumnRenamed("path", "shard")
    path = concat(lit(f"{tree.folder.root}/"), "shard")
    return materialize(files_df.select(path.alias("path"), "n_rows", "error", "shard"))


def read_readable_shards(
    spark: SparkSession, folder: str, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Like `read_dataset`, but skip unreadable files in a folder of shards and report them in a second DataFrame."""
    shards_df = inspect_shards(spark, folder)
    unreadable_df = shards_df.filter(isnotnull("error")).select("shard", "error")
    if unreadable_df.isEmpty() or get_latest_run(spark, folder):
        return read_dataset(spark, folder, id_column), unreadable_df
    readable_df = shards_df.filter(isnull("error")).select("path")
    patterns = [
        filesystem.escape_glob(row.path) for row in readable_df.toLocalIterator()
    ]
    if not patterns:
        raise FileNotFoundError(f"No readable Parquet file in {folder}")
    df = with_source_columns(_read_files(spark, *patterns), corpus_name(folder))
    return with_row_id(df, id_column), unreadable_df
