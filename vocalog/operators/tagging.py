"""Bin measures into keyword labels, using saved bin edges or edges fitted on the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from vocalog.functions.bins import label
from vocalog.measures import PITCH, Measure, BinningScheme, get_pitch_edges_key
from vocalog.operators.binning import fit_bins
from vocalog.operators.columns import require_columns, split_names, union
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.speakers import (
    filter_binnable_speakers,
    pitch_label,
    aggregate_speaker_pitch,
    get_gender_pitch_measures,
    pivot_pitch_by_gender,
)
from vocalog.session import materialize

PITCH_INPUTS = ("speaker_id", "gender", "utterance_pitch_mean")


@dataclass(frozen=True)
class FitResult:
    """A fully fitted scheme and the number of values used for each newly fitted set of edges."""

    scheme: BinningScheme
    n_kept: Mapping[str, int]


def filter_fit_splits(
    rows: DataFrame, leading_split: str | Sequence[str] | None
) -> DataFrame:
    """Select the rows to fit bins on: splits whose name contains any given substring, or all splits for None."""
    if leading_split is None:
        return rows
    return rows.filter(
        reduce(
            or_,
            (
                col("split").contains(substring)
                for substring in split_names(leading_split)
            ),
        )
    )


def _get_unfitted_measures(scheme: BinningScheme) -> dict[Measure, int]:
    return {
        m: len(scheme.labels_of(m))
        for m in scheme.measures
        if m.edges_key not in scheme.edges
    }


def _get_unfitted_pitch_measures(scheme: BinningScheme) -> dict[Measure, int]:
    pitch_measures = get_gender_pitch_measures(scheme.pitch) if scheme.pitch else ()
    return {
        m: len(scheme.labels_of(m))
        for m in pitch_measures
        if m.edges_key not in scheme.edges
    }


def _require_inputs(rows: DataFrame, scheme: BinningScheme) -> None:
    measure_columns = [measure.column for measure in scheme.measures]
    require_columns(
        rows, [*measure_columns, *(PITCH_INPUTS if scheme.pitch else ())], "Tagging"
    )


def fit_scheme(
    rows: DataFrame,
    scheme: BinningScheme,
    leading_split: str | Sequence[str] | None = None,
    speakers: DataFrame | None = None,
) -> FitResult:
    """Fit all of the scheme's missing edges in the same two passes. Pitch is fitted on speakers from all splits."""
    _require_inputs(rows, scheme)
    measures = _get_unfitted_measures(scheme)
    pitch_measures = _get_unfitted_pitch_measures(scheme)
    input_dfs = []
    if measures:
        input_dfs.append(filter_fit_splits(rows, leading_split))
    if pitch_measures:
        input_dfs.append(
            pivot_pitch_by_gender(
                materialize(aggregate_speaker_pitch(rows))
                if speakers is None
                else speakers
            )
        )
    if not input_dfs:
        return FitResult(scheme, {})
    fits = fit_bins(union(input_dfs), measures | pitch_measures).first().asDict()
    return FitResult(
        scheme.with_edges({key: fit.edges for key, fit in fits.items()}),
        {key: fit.n_kept for key, fit in fits.items()},
    )


def keyword(measure: Measure, scheme: BinningScheme) -> Column:
    return label(
        col(measure.column), scheme.edges[measure.edges_key], scheme.labels_of(measure)
    )


def label_measures(rows: DataFrame, scheme: BinningScheme) -> DataFrame:
    """Add a label for every row-level measure. This is a plain projection, so it also works on streams.

    The `speaking_rate` label overwrites the numeric column.
    """
    return rows.withColumns(
        {measure.label_column: keyword(measure, scheme) for measure in scheme.measures}
    )


def fit_and_tag(
    rows: DataFrame,
    scheme: BinningScheme,
    leading_split: str | Sequence[str] | None = None,
) -> tuple[DataFrame, BinningScheme]:
    """Fit any missing edges and add all labels. Returns the tagged rows and the fitted scheme."""
    _require_inputs(rows, scheme)
    speakers_df = aggregate_speaker_pitch(rows) if scheme.pitch else None
    if _get_unfitted_pitch_measures(scheme):
        speakers_df = materialize(speakers_df)
    scheme = fit_scheme(rows, scheme, leading_split, speakers_df).scheme
    if scheme.pitch:
        pitch_labels_df = filter_binnable_speakers(speakers_df).select(
            "speaker_id", pitch_label(scheme).alias("pitch")
        )
        rows = lookup_join(
            rows.drop("pitch"), pitch_labels_df, ["speaker_id"], spread_by="utt_id"
        )
    return label_measures(rows, scheme), scheme


def tag(
    rows: DataFrame,
    scheme: BinningScheme,
    leading_split: str | Sequence[str] | None = None,
) -> DataFrame:
    return fit_and_tag(rows, scheme, leading_split)[0]


def label_speakers(rows: DataFrame, scheme: BinningScheme) -> DataFrame:
    """Return one row per speaker with its `pitch` label. Speakers are weighted equally in the fit."""
    speakers_df = materialize(aggregate_speaker_pitch(rows))
    fitted_scheme = fit_scheme(rows, scheme.only(PITCH), speakers=speakers_df).scheme
    return speakers_df.withColumn("pitch", pitch_label(fitted_scheme))


def tag_groups(
    rows: DataFrame, scheme: BinningScheme, by: str = "shard", order_by: str = "row_no"
) -> tuple[DataFrame, DataFrame]:
    """Tag every group with bins fitted on that group alone.

    Returns the tagged rows and a table of each group's `edges` and `n_kept` per `feature`.
    """
    _require_inputs(rows, scheme)
    if scheme.edges:
        raise ValueError(
            "Saved edges hold for all groups alike; they cannot be combined with a fit per group"
        )
    features = [measure.edges_key for measure in scheme.measures]
    fits = measured(
        fit_bins(rows, _get_unfitted_measures(scheme), [by], order_by).select(
            by, struct(*features).alias("_fits")
        )
    )
    edges_df = fits.rows.select(by, "_fits.*").unpivot(by, features, "feature", "fit")

    if scheme.pitch:
        speakers_df = materialize(
            filter_binnable_speakers(aggregate_speaker_pitch(rows, [by], order_by))
        )
        n_bins = {scheme.pitch: len(scheme.labels_of(PITCH))}
        pitch_fits = measured(
            fit_bins(speakers_df, n_bins, [by, "gender"], "speaker_id")
        )
        fit = col(PITCH.edges_key)
        pitch_labels_df = lookup_join(
            speakers_df, pitch_fits, [by, "gender"], spread_by="speaker_id"
        ).select(
            by,
            "speaker_id",
            label(col("mean_pitch"), fit["edges"], scheme.labels_of(PITCH)).alias(
                "pitch"
            ),
        )
        rows = lookup_join(
            rows.drop("pitch"), pitch_labels_df, [by, "speaker_id"], spread_by=order_by
        )
        feature = concat(lit(get_pitch_edges_key("")), "gender")
        edges_df = edges_df.unionByName(
            pitch_fits.rows.select(by, feature.alias("feature"), fit.alias("fit"))
        )

    labels = {
        m.label_column: label(
            col(m.column), col("_fits")[m.edges_key]["edges"], scheme.labels_of(m)
        )
        for m in scheme.measures
    }
    # Run this join last so that, if it shuffles, it also co-locates each group's rows for the write.
    tagged_df = lookup_join(rows, fits, [by], spread_by=order_by)
    return tagged_df.withColumns(labels).drop("_fits"), edges_df.select(
        by, "feature", "fit.*"
    )
