"""Models that predict a speaker's gender, accent and voice type from pitch and speaking rate."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    transform,
    try_divide,
    when,
)

from vocalog import vocabulary
from vocalog.functions.literals import nested_literal
from vocalog.functions.numbers import deviation, present
from vocalog.measures import GENDERS
from vocalog.models.linear import (
    MAX_CLASSES,
    LinearModel,
    fit_classifier,
    softmax_probability,
)
from vocalog.operators.speakers import first_non_null

Ranges = Mapping[str, tuple[float, float]]

# Typical value of each voice measure, imputed for speakers with no valid measurements.
VOICE_FEATURE_DEFAULTS = {
    "utterance_pitch_mean": 160.0,
    "utterance_pitch_std": 35.0,
    "speaking_rate": 13.0,
    "speech_duration": 5.0,
}
# Limits of the human voice. Values outside these ranges are measurement errors.
PLAUSIBLE_RANGES = {
    "utterance_pitch_mean": (30.0, 1000.0),
    "utterance_pitch_std": (1.0, 400.0),
    "speaking_rate": (2.0, 40.0),
}
VOICE_MEAN_COLUMNS = {
    "mean_pitch": "utterance_pitch_mean",
    "mean_pitch_std": "utterance_pitch_std",
    "mean_rate": "speaking_rate",
}


def extract_voice_features(
    df: DataFrame, valid_ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Compute the mean log of each voice measure per speaker, plus `known_gender`, `known_accent` and `has_pitch`.

    Values outside `valid_ranges` are ignored. A measure without a range keeps all positive values.
    """
    partial_aggs, means = [], []
    for name, default in VOICE_FEATURE_DEFAULTS.items():
        log_value = log(
            when(col(name).between(*valid_ranges.get(name, (0.0, math.inf))), col(name))
        )
        partial_aggs += [
            F.sum(log_value).alias(f"sum_{name}"),
            count(log_value).alias(f"n_{name}"),
        ]
        mean = try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}"))
        means.append(coalesce(mean, log(lit(default))).alias(name))
    partial_stats = (
        df.filter(isnotnull("speaker_id"))
        .groupBy("speaker_id", "gender", "accent")
        .agg(
            F.min("utt_id").alias("first_row"),
            count(present("utterance_pitch_mean")).alias("n_pitch"),
            *partial_aggs,
        )
    )
    gender = first_non_null(col("gender"), "first_row")
    accent = col("accent")
    return partial_stats.groupBy("speaker_id").agg(
        when(gender.isin(*GENDERS), gender).alias("known_gender"),
        first_non_null(
            when(~accent.isin("", vocabulary.UNKNOWN_ACCENT), accent), "first_row"
        ).alias("known_accent"),
        (F.sum("n_pitch") > 0).alias("has_pitch"),
        *means,
    )


def fit_speaker_classifier(
    features: DataFrame, target: str, max_classes: int = MAX_CLASSES
) -> LinearModel:
    return fit_classifier(
        features,
        list(VOICE_FEATURE_DEFAULTS),
        target,
        "speaker_id",
        max_classes=max_classes,
    )


def predict_gender(
    features: DataFrame, model: LinearModel, held_out: bool = False
) -> DataFrame:
    """Add `p_female` and `predicted_gender`. The probability is 0.5 if there was no training data."""
    scores = col("_scores")
    female_score = (
        scores[model.classes.index("female")]
        if "female" in model.classes
        else lit(None).cast("double")
    )
    p_female = when(array_max(scores).isNull(), 0.5).otherwise(
        coalesce(softmax_probability(female_score, scores), lit(0.0))
    )
    return (
        features.withColumn("_scores", model.scores("speaker_id" if held_out else None))
        .withColumn("p_female", p_female)
        .withColumn(
            "predicted_gender", when(col("p_female") >= 0.5, "female").otherwise("male")
        )
        .drop("_scores")
    )


def predict_accent(
    features: DataFrame, model: LinearModel, held_out: bool = False
) -> DataFrame:
    """Add `predicted_accent` and its `confidence`. Both are null if there was no training data."""
    scores = col("_scores")
    max_score = array_max(scores)
    confidence = when(max_score.isNotNull(), softmax_probability(max_score, scores))
    scored = features.withColumn(
        "_scores", model.scores("speaker_id" if held_out else None)
    )
    return scored.withColumns(
        {"predicted_accent": model.likeliest(scores), "confidence": confidence}
    ).drop("_scores")


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the accuracy for each true class. The row with a null class holds the overall accuracy."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("double")
    labelled = predictions.filter(isnotnull(label_col)).select(
        label_col, is_correct.alias("right")
    )
    return labelled.rollup(label_col).agg(
        count("*").alias("n"), avg("right").alias("accuracy")
    )


def compute_voice_means(df: DataFrame) -> DataFrame:
    """Average pitch, pitch standard deviation and speaking rate per speaker, over rows that contain speech.

    Speakers missing any of the three means are dropped.
    """
    speech_df = df.filter(isnotnull("speaker_id") & (present("speech_duration") > 0))
    means = (
        avg(present(column)).alias(name) for name, column in VOICE_MEAN_COLUMNS.items()
    )
    return speech_df.groupBy("speaker_id").agg(*means).dropna()


@dataclass(frozen=True)
class VoiceClusters:
    """The mean and standard deviation used to scale each of `VOICE_MEAN_COLUMNS`, and the scaled centroids."""

    scaling: dict[str, list[float]]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        return [
            (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in self.scaling.items()
        ]

    def voice_type(self) -> Column:
        def squared_distance(centroid: Column) -> Column:
            return sum(
                (value - centroid[i]) ** 2 for i, value in enumerate(self.scaled())
            )

        distances = transform(
            nested_literal(self.centres, "array<array<double>>"), squared_distance
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_voice_clusters(
    speakers: DataFrame, n_clusters: int = 8, seed: int = 0
) -> VoiceClusters:
    """Fit k-means on the standardized output of `compute_voice_means`."""
    scaling = speakers.agg(
        *(array(avg(name), deviation(name)).alias(name) for name in VOICE_MEAN_COLUMNS)
    ).first()
    unfitted = VoiceClusters(scaling.asDict(), [[0.0] * len(VOICE_MEAN_COLUMNS)])
    if not any(std for _, std in scaling):
        return unfitted
    features = speakers.select(
        array_to_vector(array(*unfitted.scaled())).alias("features")
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.02).fit(features)
    return VoiceClusters(
        unfitted.scaling,
        sorted(centroid.tolist() for centroid in model.clusterCenters()),
    )
