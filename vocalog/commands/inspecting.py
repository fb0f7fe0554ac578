"""Commands that inspect a corpus without modifying it."""

from collections.abc import Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from vocalog.commands.inputs import load_scheme, load_store
from vocalog.operators import audio, binning, speakers, statistics
from vocalog.operators.prompts import MODE_INPUTS
from vocalog.operators.tagging import filter_fit_splits
from vocalog.plans import clean, ingest
from vocalog.sources.datasets import read_dataset
from vocalog.sources.outputs import new_run

_MAX_DISPLAY_ROWS = 50


def _show_or_write(rows: DataFrame, output: str | None) -> None:
    if output is None:
        rows.show(_MAX_DISPLAY_ROWS, truncate=80)
    else:
        with new_run(rows.sparkSession, output) as run:
            run.write(rows)


def show(
    spark: SparkSession, source: str, columns: Sequence[str] = ("*",), rows: int = 10
) -> None:
    """Print a corpus's schema and its first rows."""
    df = read_dataset(spark, source).select(*columns)
    df.printSchema()
    df.show(rows, truncate=80)


def count_rows(spark: SparkSession, source: str, output: str) -> None:
    """Count the rows in each Parquet file in a directory and report unreadable files."""
    _show_or_write(ingest.count_shard_rows(spark, source, output), None)


def count_values(
    spark: SparkSession, source: str, columns: Sequence[str], output: str | None = None
) -> None:
    """Compute value counts for the given columns."""
    counts_df = statistics.value_counts(read_dataset(spark, source), columns)
    _show_or_write(counts_df.orderBy("column_name", desc("n_rows"), "value"), output)


def check_audio(
    spark: SparkSession,
    source: str,
    audio_store: str | None = None,
    output: str | None = None,
) -> None:
    """Report whether each clip's audio can be decoded, along with its sample rate and duration."""
    clips_df = read_dataset(spark, source, "clip_id").select(
        "clip_id", "shard", "row_no", "audio"
    )
    _show_or_write(
        audio.inspect_audio(
            clips_df, load_store(spark, audio_store, source), empty_is_absent=True
        ),
        output,
    )


def check_columns(
    spark: SparkSession,
    source: str,
    modes: Sequence[str] = tuple(MODE_INPUTS),
    strict: bool = False,
    output: str | None = None,
) -> None:
    """Report shards that are missing columns required by a prompt mode."""
    _show_or_write(
        clean.check_prompt_inputs(read_dataset(spark, source), modes, strict), output
    )


def histograms(
    spark: SparkSession,
    source: str,
    output: str,
    leading_split: str | None = None,
    pitch: bool = True,
    quality: bool = True,
    tolerances: dict[str, float | None] | None = None,
) -> None:
    """Write histograms of each metric with and without outliers to help tune outlier tolerances."""
    df = read_dataset(spark, source, "utt_id")
    scheme = load_scheme(spark, "v1", None, pitch, quality, tolerances)
    with new_run(spark, output) as run:
        run.write(
            binning.histograms(filter_fit_splits(df, leading_split), scheme.measures)
        )
        if pitch:
            run.write(speakers.compute_pitch_histograms(df, scheme.pitch), name="pitch")


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a predefined query, such as `statistics.corpus_summary`, against a directory of tables."""
    module_name, _, function_name = name.partition(".")
    _show_or_write(
        getattr(import_module(f"vocalog.queries.{module_name}"), function_name)(
            spark, tables
        ),
        output,
    )
