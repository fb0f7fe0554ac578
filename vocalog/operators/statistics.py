"""Summary statistics for corpora, shards and labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vocalog.functions.bins import bin_index
from vocalog.functions.numbers import deviation, hours, present
from vocalog.functions.text import count_tokens
from vocalog.measures import BinningScheme
from vocalog.operators.columns import unpivot_entries
from vocalog.operators.tagging import keyword

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def corpus_summary(df: DataFrame, by: Sequence[str] = ("corpus", "split")) -> DataFrame:
    """Compute the size statistics for a dataset card."""
    seconds = col("speech_duration")
    gender = col("gender")
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_distinct("shard").alias("n_shards"),
        count_distinct("sample_id").alias("n_samples"),
        count_distinct("speaker_id").alias("n_speakers"),
        F.sum(count_tokens("text")).alias("n_words"),
        hours(seconds).alias("hours"),
        hours(when(gender == "male", seconds)).alias("male_hours"),
        hours(when(gender == "female", seconds)).alias("female_hours"),
    )


def profile_cardinality(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts, shuffling only one small sketch per group."""
    aggs = []
    for column in columns:
        # Hash the values first because the sketch ignores empty strings.
        sketch = hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _DISTINCT_SKETCH_BITS
        )
        aggs.append(
            struct(
                count_if(isnull(column)).alias("n_null"),
                count(column).alias("n_filled"),
                hll_sketch_estimate(sketch).alias("n_distinct"),
            ).alias(column)
        )
    wide_df = df.groupBy(*by).agg(*aggs)
    return wide_df.unpivot(list(by), list(columns), "column_name", "figures").select(
        *by, "column_name", "figures.*"
    )


def compute_measure_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each measure per group. Also works on streams."""
    aggs = []
    for column in columns:
        value = present(column)
        aggs.append(
            struct(
                count(value).alias("n_values"),
                count_if(value.isNull()).alias("n_missing"),
                avg(value).alias("mean"),
                deviation(value).alias("std"),
                F.min(value).alias("minimum"),
                F.max(value).alias("maximum"),
            ).alias(column)
        )
    wide_df = df.groupBy(*by).agg(*aggs)
    return wide_df.unpivot(list(by), list(columns), "measure", "figures").select(
        *by, "measure", "figures.*"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column, including nulls. Values are cast to strings."""
    entries = {column: {"value": col(column).cast("string")} for column in columns}
    return (
        unpivot_entries(df, [], "column_name", entries)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )


def count_labels(tagged_df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Rank each column's labels by frequency. `n_distinct` counts null as a value if it occurs."""
    column_window = Window.partitionBy("column_name")
    return (
        value_counts(tagged_df, label_columns)
        .withColumn("n_distinct", count("*").over(column_window).cast("int"))
        .filter(isnotnull("value"))
        .withColumn(
            "place", row_number().over(column_window.orderBy(desc("n_rows"), "value"))
        )
        .select(
            "column_name", col("value").alias("label"), "n_rows", "place", "n_distinct"
        )
    )


def compute_label_transitions(
    df: DataFrame, old_scheme: BinningScheme, new_scheme: BinningScheme
) -> DataFrame:
    """Compute the distribution of new labels for each old label."""
    entries = {
        m.column: {
            "old_label": keyword(m, old_scheme),
            "new_label": keyword(m, new_scheme),
        }
        for m in old_scheme.measures
    }
    return (
        unpivot_entries(df, [], "measure", entries)
        .filter(isnotnull("old_label"))
        .groupBy("measure", "old_label", "new_label")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "share",
            col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy("measure", "old_label")),
        )
    )


def compute_edge_coverage(
    df: DataFrame, scheme: BinningScheme, by: Sequence[str]
) -> DataFrame:
    """Count the values outside the saved bin edges and measure the imbalance across bins."""
    entries = {}
    for measure in scheme.measures:
        value = present(measure.column)
        edges = scheme.edges[measure.edges_key]
        entries[measure.column] = {
            "bin_no": bin_index(value, edges),
            "below": value < edges[0],
            "above": value > edges[-1],
        }
    bin_counts_df = (
        unpivot_entries(df, by, "measure", entries)
        .groupBy(*by, "measure", "bin_no")
        .agg(
            count("bin_no").alias("n"),
            count_if("below").alias("below"),
            count_if("above").alias("above"),
        )
    )
    return bin_counts_df.groupBy(*by, "measure").agg(
        F.sum("n").alias("n_values"),
        F.sum("below").alias("n_below"),
        F.sum("above").alias("n_above"),
        count("bin_no").cast("int").alias("bins_used"),
        try_divide(F.max("n"), F.sum("n")).alias("top_share"),
    )


def find_missing_columns(
    df: DataFrame, required_by_mode: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each shard and `mode`, list the required columns that are missing or entirely null in that shard."""
    columns = sorted(
        {column for required in required_by_mode.values() for column in required}
    )
    non_null_counts_df = df.groupBy("shard").agg(
        *(
            count(column if column in df.columns else lit(None)).alias(column)
            for column in columns
        )
    )
    entries = {
        mode: {
            "lacking": concat_ws(
                ",", *(when(col(column) == 0, column) for column in sorted(required))
            )
        }
        for mode, required in required_by_mode.items()
    }
    return unpivot_entries(non_null_counts_df, ["shard"], "mode", entries).withColumn(
        "ready", col("lacking") == ""
    )
