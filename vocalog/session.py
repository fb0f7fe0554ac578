"""Spark session helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Spark defaults to the legacy INT96 type, which other Parquet readers treat as timezone-naive.
PORTABLE_TIMESTAMPS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Python workers hold several copies of each batch, and audio batches would otherwise grow to 64 MB.
SMALL_ARROW_BATCHES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)
}


def get_or_create_session(app_name: str = "vocalog") -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    # Spark's defaults of thousands of rows per batch would hold gigabytes of audio in every task.
    for batch_size_key in (
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    ):
        spark.conf.set(batch_size_key, spark.conf.get(batch_size_key, "256"))
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vocalog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_sum(df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and sum `amount` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.sum(amount).alias("total")))
    return materialized_df, observation.get["total"] or 0


def stage(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialize the DataFrame as Parquet. Use this for large results that are read more than once."""
    path = new_temp_folder(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
