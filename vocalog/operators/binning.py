"""Equal-width binning of measures, with outliers excluded.

All measures share two passes over the data: one for means and standard deviations, and one for the range of
the non-outlier values. Both passes aggregate before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    struct,
    try_divide,
    when,
)

from vocalog.functions.bins import (
    bin_range,
    equal_width_edge,
    equal_width_edges,
    histogram_bin,
)
from vocalog.functions.literals import nested_literal
from vocalog.functions.numbers import deviation, present, is_within_tolerance
from vocalog.measures import Measure
from vocalog.operators.columns import unpivot_entries
from vocalog.operators.joins import lookup_join
from vocalog.session import create_small_dataframe

HISTOGRAM_BINS = 100


def _with_global_aggregates(df: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    """Compute numeric aggregates over the whole DataFrame and add them as literal columns."""
    aggregates = df.agg(*agg_exprs).first().asDict()
    return df.withColumns(
        {name: lit(value).cast("double") for name, value in aggregates.items()}
    )


def _with_group_moments(
    df: DataFrame,
    measures: Sequence[Measure],
    group_by: Sequence[str] = (),
    row_key: str | None = None,
) -> DataFrame:
    """Add the group mean and standard deviation of each measure that has an outlier tolerance."""
    moments = []
    for measure in measures:
        if measure.tolerance is not None:
            value = present(measure.column)
            moments.append(avg(value).alias(f"_mean_{measure.column}"))
            moments.append(deviation(value).alias(f"_std_{measure.column}"))
    if not moments:
        return df
    if not group_by:
        return _with_global_aggregates(df, moments)
    return lookup_join(
        df, df.groupBy(*group_by).agg(*moments), group_by, spread_by=row_key
    )


def _kept(measure: Measure) -> Column:
    """Return the measure's value, or null if it is missing or an outlier."""
    value = present(measure.column)
    if measure.tolerance is None:
        return value
    mean = col(f"_mean_{measure.column}")
    std = col(f"_std_{measure.column}")
    return when(is_within_tolerance(value, mean, std, measure.tolerance), value)


def _fitted_range(measure: Measure, inliers: Column) -> tuple[Column, Column]:
    if measure.lower_bound is None:
        return bin_range(F.min(inliers), F.max(inliers))
    error_message = f"No kept value of {measure.column} lies above the lower bound {measure.lower_bound}"
    high = when(F.max(inliers) > measure.lower_bound, F.max(inliers)).otherwise(
        raise_error(error_message)
    )
    return lit(float(measure.lower_bound)), high


def fit_bins(
    df: DataFrame,
    n_bins: Mapping[Measure, int],
    group_by: Sequence[str] = (),
    row_key: str = "utt_id",
) -> DataFrame:
    """Return one row per group, with a struct of `edges` and `n_kept` under each measure's `edges_key`."""
    agg_exprs = []
    for measure, bin_count in n_bins.items():
        inliers = _kept(measure)
        edges = equal_width_edges(*_fitted_range(measure, inliers), bin_count)
        agg_exprs.append(
            struct(edges.alias("edges"), count(inliers).alias("n_kept")).alias(
                measure.edges_key
            )
        )
    return (
        _with_group_moments(df, list(n_bins), group_by, row_key)
        .groupBy(*group_by)
        .agg(*agg_exprs)
    )


def find_outliers(
    df: DataFrame, measures: Sequence[Measure], row_key: str = "utt_id"
) -> DataFrame:
    """Return the outliers excluded from bin fitting, with their z-score in `z`."""
    checked_measures = [
        measure for measure in measures if measure.tolerance is not None
    ]
    entries = {}
    for measure in checked_measures:
        value = when(_kept(measure).isNull(), present(measure.column))
        z_score = try_divide(
            value - col(f"_mean_{measure.column}"), col(f"_std_{measure.column}")
        )
        entries[measure.column] = {"value": value, "z": z_score}
    unpivoted_df = unpivot_entries(
        _with_group_moments(df, checked_measures), [row_key], "measure", entries
    )
    return unpivoted_df.filter(col("value").isNotNull())


def histograms(
    df: DataFrame, measures: Sequence[Measure], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute each measure's histogram 'before' and 'after' outlier removal, including empty bins."""
    labels = [
        (measure.column, stage) for measure in measures for stage in ("before", "after")
    ]
    series = [
        expr
        for measure in measures
        for expr in (present(measure.column), _kept(measure))
    ]
    series_df = _with_group_moments(df, measures).select(
        *(expr.alias(f"series_{i}") for i, expr in enumerate(series))
    )
    ranges = series_df.agg(
        *(array(*bin_range(F.min(name), F.max(name))) for name in series_df.columns)
    ).first()

    series_range = nested_literal(list(ranges), "array<array<double>>")[col("series")]
    low = series_range[0]
    high = series_range[1]
    bin_no = col("bin_no")
    counts = (
        series_df.select(posexplode(array(*series_df.columns)).alias("series", "value"))
        .filter(isnotnull("value"))
        .groupBy(
            "series", histogram_bin(col("value"), low, high, n_bins).alias("bin_no")
        )
        .count()
    )
    all_bins = [
        (series_no, *label, k)
        for series_no, label in enumerate(labels)
        for k in range(n_bins)
    ]
    grid = create_small_dataframe(
        df.sparkSession,
        "series int, measure string, stage string, bin_no int",
        all_bins,
    )
    return grid.join(counts, ["series", "bin_no"], "left").select(
        "measure",
        "stage",
        "bin_no",
        equal_width_edge(low, high, n_bins, bin_no).alias("low"),
        equal_width_edge(low, high, n_bins, bin_no + 1).alias("high"),
        coalesce("count", lit(0)).alias("n_values"),
    )
