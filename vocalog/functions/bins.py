"""Column expressions for computing bin edges and assigning labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    isnull,
    least,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)


def label(value: Column, edges: Sequence[float] | Column, labels: Sequence) -> Column:
    """Return `labels[k]`, where k is the number of inner edges strictly below the value.

    A value on an edge gets the lower label, and out-of-range values get the first or last label.
    NaN sorts above every number and gets the last label; null stays null. `edges` is a list
    or an array column with `len(labels) + 1` entries.
    """
    if not isinstance(edges, Column):
        if len(edges) != len(labels) + 1:
            raise ValueError(
                f"{len(labels)} labels need {len(labels) + 1} edges, got {len(edges)}"
            )
        if list(edges) != sorted(edges):
            raise ValueError(f"Edges must rise, got {list(edges)}")
    case_expr = when(isnull(value), None)
    for upper_index, bin_label in enumerate(labels[:-1], start=1):
        case_expr = case_expr.when(value <= edges[upper_index], bin_label)
    return case_expr.otherwise(labels[-1])


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the value's zero-based bin index, using the same rules as `label`."""
    return label(value, edges, range(len(edges) - 1))


def bin_range(minimum: Column, maximum: Column) -> tuple[Column, Column]:
    """Return the binning range: 0 to 1 for empty input, and a unit-width range centred on a constant input."""
    margin = when(minimum == maximum, 0.5).otherwise(0.0)
    return coalesce(minimum - margin, lit(0.0)), coalesce(maximum + margin, lit(1.0))


def equal_width_edge(
    low: Column, high: Column, n_bins: int, edge_index: Column
) -> Column:
    """Return the equal-width bin edge at `edge_index`. The last edge is exactly `high`."""
    return when(edge_index == n_bins, high).otherwise(
        low + edge_index * ((high - low) / n_bins)
    )


def equal_width_edges(low: Column, high: Column, n_bins: int) -> Column:
    return transform(
        sequence(lit(0), lit(n_bins)), lambda k: equal_width_edge(low, high, n_bins, k)
    )


def histogram_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the index of the bin where `lower edge <= value < upper edge`. The last bin includes its upper edge.

    Floating-point division can be off by one bin near an edge, so the estimate is checked against the actual edges.
    """
    estimate = least(
        floor(try_divide(value - low, high - low) * n_bins), lit(n_bins - 1)
    )
    too_high = value < equal_width_edge(low, high, n_bins, estimate)
    too_low = (estimate < n_bins - 1) & (
        value >= equal_width_edge(low, high, n_bins, estimate + 1)
    )
    return (estimate - too_high.cast("int") + too_low.cast("int")).cast("int")
