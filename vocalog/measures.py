"""Definitions of the measures to tag, with their labels, outlier tolerances and bin edges."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from vocalog import vocabulary

GENDERS = ("male", "female")


@dataclass(frozen=True)
class Measure:
    """A numeric column and the rule for binning it into labels.

    `labels_key` and `edges_key` are its keys in the labels and edges files. When bins are fitted,
    values `tolerance` standard deviations or more from the mean are ignored (None keeps all), and
    the bins start at `lower_bound` if it is set.
    """

    column: str
    label_column: str
    labels_key: str
    edges_key: str
    tolerance: float | None
    lower_bound: float | None = None


SPEAKING_RATE = Measure(
    "speaking_rate", "speaking_rate", "speaker_rate_bins", "speaking_rate", 4.0
)
NOISE = Measure("snr", "noise", "snr_bins", "noise", 3.5)
REVERBERATION = Measure(
    "c50", "reverberation", "reverberation_bins", "reverberation", 4.0
)
SPEECH_MONOTONY = Measure(
    "utterance_pitch_std",
    "speech_monotony",
    "utterance_level_std",
    "speech_monotony",
    4.0,
)
DISTORTION = Measure("si_sdr", "sdr_noise", "sdr_bins", "si-sdr", None)
QUALITY = Measure("pesq", "pesq_speech_quality", "pesq_bins", "pesq", None)
# Pitch is binned on the per-speaker mean, with separate edges for each gender.
PITCH = Measure("mean_pitch", "pitch", "speaker_level_pitch_bins", "pitch_bins", 2.0)

BASIC_MEASURES = (SPEAKING_RATE, NOISE, REVERBERATION, SPEECH_MONOTONY)
ROW_MEASURES = (*BASIC_MEASURES, DISTORTION, QUALITY)
ROW_COLUMNS = tuple(measure.column for measure in ROW_MEASURES)


def get_pitch_edges_key(gender: str) -> str:
    return f"{PITCH.edges_key}_{gender}"


@dataclass(frozen=True)
class BinningScheme:
    """Configuration for binning measures into labels. Edges are fitted for measures with no entry in `edges`."""

    measures: tuple[Measure, ...] = ROW_MEASURES
    pitch: Measure | None = PITCH
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    edges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def labels_of(self, measure: Measure) -> Sequence[str]:
        """Return the measure's labels in ascending bin order, using the defaults unless `labels` overrides them."""
        return (
            self.labels.get(measure.labels_key)
            or vocabulary.LABELS_V1[measure.labels_key]
        )

    @property
    def label_columns(self) -> list[str]:
        return [
            measure.label_column for measure in (self.pitch, *self.measures) if measure
        ]

    def only(self, *measures: Measure) -> BinningScheme:
        columns = {measure.column for measure in measures}
        selected = tuple(
            measure for measure in self.measures if measure.column in columns
        )
        return replace(
            self,
            measures=selected,
            pitch=self.pitch if PITCH.column in columns else None,
        )

    def without_pitch(self) -> BinningScheme:
        return replace(self, pitch=None)

    def without_quality(self) -> BinningScheme:
        return self.only(PITCH, *BASIC_MEASURES)

    def with_edges(self, edges: Mapping[str, Sequence[float]]) -> BinningScheme:
        return replace(self, edges={**self.edges, **edges})

    def with_tolerances(self, **by_label_column: float | None) -> BinningScheme:
        return self._changed(
            by_label_column, lambda measure, value: replace(measure, tolerance=value)
        )

    def with_lower_bounds(self, **by_label_column: float | None) -> BinningScheme:
        return self._changed(
            by_label_column, lambda measure, value: replace(measure, lower_bound=value)
        )

    def _changed(
        self, overrides: Mapping[str, float | None], update_fn: Callable
    ) -> BinningScheme:
        unknown = sorted(set(overrides) - set(self.label_columns))
        if unknown:
            raise ValueError(
                f"Unknown label columns {unknown}; choose from {self.label_columns}"
            )

        def apply_override(measure: Measure | None) -> Measure | None:
            if measure and measure.label_column in overrides:
                return update_fn(measure, overrides[measure.label_column])
            return measure

        return replace(
            self,
            measures=tuple(map(apply_override, self.measures)),
            pitch=apply_override(self.pitch),
        )
