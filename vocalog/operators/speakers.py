"""Speaker-level statistics. Pitch is binned relative to other speakers of the same gender."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    expr,
    struct,
    try_divide,
    when,
)

from vocalog.functions.bins import bin_index, label
from vocalog.functions.literals import nested_literal
from vocalog.functions.numbers import hours, present
from vocalog.measures import GENDERS, PITCH, Measure, BinningScheme, get_pitch_edges_key
from vocalog.operators.binning import histograms
from vocalog.operators.joins import SizedTable, lookup_join
from vocalog.session import materialize, create_small_dataframe

_ENTRY_BYTES = 24


def first_non_null(value: Column, order_by: str) -> Column:
    """Aggregate to the first non-null value ordered by `order_by`, breaking ties by the lowest value."""
    return F.min(when(value.isNotNull(), struct(order_by, value.alias("value"))))[
        "value"
    ]


def aggregate_speaker_pitch(
    df: DataFrame, by: Sequence[str] = (), order_by: str = "utt_id"
) -> DataFrame:
    """Return one row per speaker (within `by`) with the first non-null `gender`, `n_rows` and `mean_pitch`.

    Grouping by gender first keeps strings out of the aggregation buffer, so the pass over the input is a
    hash aggregation and only its small result needs sorting.
    """
    pitch = present("utterance_pitch_mean")
    partial_agg_df = (
        df.filter(col("speaker_id").isNotNull())
        .groupBy(*by, "speaker_id", "gender")
        .agg(
            F.min(order_by).alias("first_row"),
            count("*").alias("n_rows"),
            count(pitch).alias("n_values"),
            F.sum(pitch).alias("pitch_sum"),
            F.min(pitch).alias("lowest"),
            F.max(pitch).alias("highest"),
        )
    )
    # The mean of identical values must be exact, or rounding would make speakers with the same constant pitch differ.
    mean = when(F.min("lowest") == F.max("highest"), F.min("lowest")).otherwise(
        try_divide(F.sum("pitch_sum"), F.sum("n_values"))
    )
    return partial_agg_df.groupBy(*by, "speaker_id").agg(
        first_non_null(col("gender"), "first_row").alias("gender"),
        F.sum("n_rows").alias("n_rows"),
        mean.alias("mean_pitch"),
    )


def filter_binnable_speakers(speakers_df: DataFrame) -> DataFrame:
    """Keep speakers with a non-null mean pitch and a gender that has bin edges."""
    return speakers_df.filter(
        col("gender").isin(*GENDERS) & col("mean_pitch").isNotNull()
    )


def pivot_pitch_by_gender(speakers_df: DataFrame) -> DataFrame:
    """Pivot mean pitch into one column per gender, so that each can be treated as a separate measure."""
    return speakers_df.select(
        *(
            when(col("gender") == gender, col("mean_pitch")).alias(gender)
            for gender in GENDERS
        )
    )


def get_gender_pitch_measures(pitch: Measure) -> list[Measure]:
    return [
        replace(pitch, column=gender, edges_key=get_pitch_edges_key(gender))
        for gender in GENDERS
    ]


def pitch_label(scheme: BinningScheme, labels: Sequence | None = None) -> Column:
    """Return the label for `mean_pitch` using the bin edges for `gender`, or null if that gender has none."""
    labels = labels or scheme.labels_of(PITCH)
    mean = col("mean_pitch")
    gender = col("gender")
    return coalesce(
        *(
            when(gender == g, label(mean, scheme.edges[get_pitch_edges_key(g)], labels))
            for g in GENDERS
        )
    )


def pitch_bin(scheme: BinningScheme) -> Column:
    return pitch_label(
        scheme, range(len(scheme.edges[get_pitch_edges_key(GENDERS[0])]) - 1)
    )


def compute_pitch_histograms(df: DataFrame, pitch: Measure = PITCH) -> DataFrame:
    """Compute the distribution of the speakers' mean pitch per gender, with and without outliers."""
    histograms_df = histograms(
        materialize(pivot_pitch_by_gender(aggregate_speaker_pitch(df))),
        get_gender_pitch_measures(pitch),
    )
    return histograms_df.withColumnsRenamed(
        {"measure": "gender", "n_values": "n_speakers"}
    )


def with_speaker_name(
    df: DataFrame,
    names_by_id: Mapping[str, str],
    output_column: str = "speaker_name",
    speaker_column: str = "speaker_id",
) -> DataFrame:
    """Add the speaker's name by looking up its ID as a string. Empty names are treated as missing."""
    entries = [
        (str(speaker_id), name) for speaker_id, name in names_by_id.items() if name
    ]
    n_bytes = sum(
        len(text.encode()) + _ENTRY_BYTES for entry in entries for text in entry
    )
    lookup = SizedTable(
        create_small_dataframe(
            df.sparkSession, f"_named string, {output_column} string", entries
        ),
        n_bytes,
    )
    spread_by = next(
        (name for name in ("utt_id", "row_no") if name in df.columns), None
    )
    keyed_df = df.drop(output_column).withColumn(
        "_named", col(speaker_column).cast("string")
    )
    return lookup_join(keyed_df, lookup, ["_named"], spread_by=spread_by).drop("_named")


def build_speaker_profiles(df: DataFrame, scheme: BinningScheme) -> DataFrame:
    """Return each speaker's row count, hours, number of distinct genders and most frequent label per measure.

    Ties between labels go to the lower bin. Using one count column per bin keeps the aggregation to one
    small row per speaker and task, however many utterances a speaker has.
    """
    bin_columns = {
        m.column: bin_index(present(m.column), scheme.edges[m.edges_key])
        for m in scheme.measures
    }
    count_aggs, mode_aggs = [], []
    for measure in scheme.measures:
        labels = list(scheme.labels_of(measure))
        count_columns = [f"_{measure.column}_{k}" for k in range(len(labels))]
        count_aggs += [
            expr(f"count_if({measure.column} = {k}) AS {name}")
            for k, name in enumerate(count_columns)
        ]
        bin_counts = array(*map(F.sum, count_columns))
        mode_position = array_position(bin_counts, array_max(bin_counts)).cast("int")
        mode_label = when(
            array_max(bin_counts) > 0,
            element_at(nested_literal(labels, "array<string>"), mode_position),
        )
        mode_aggs.append(mode_label.alias(measure.label_column))
    partial_agg_df = (
        df.filter(col("speaker_id").isNotNull())
        .withColumns(bin_columns)
        .groupBy("speaker_id", "gender")
        .agg(
            count("*").alias("n_rows"),
            F.sum(present("speech_duration")).alias("seconds"),
            *count_aggs,
        )
    )
    return partial_agg_df.groupBy("speaker_id").agg(
        F.sum("n_rows").alias("n_rows"),
        hours("seconds").alias("hours"),
        count("gender").cast("int").alias("n_genders"),
        *mode_aggs,
    )
