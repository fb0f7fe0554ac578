"""Column expressions for arrays of half-open intervals, each a struct of `start` (inclusive) and `end` (exclusive)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    flatten,
    get,
    lit,
    struct,
    transform,
    zip_with,
)


def stretch(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given their starts and ends as independently sorted arrays.

    A gap occurs exactly where start i + 1 is greater than end i, because every interval that has
    started by then has also ended.
    """
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(merged_starts, merged_ends, stretch)


def intervals_contain(intervals: Column, point: Column) -> Column:
    return exists(
        intervals, lambda x: (x["start"] <= point) & (point < x["end"])
    ).eqNullSafe(True)


def slice_by_intervals(frames: Column, intervals: Column) -> Column:
    """Return the array elements whose indices fall within the given disjoint intervals."""
    return flatten(
        transform(
            intervals, lambda x: F.slice(frames, x["start"] + 1, x["end"] - x["start"])
        )
    )
