"""Jobs that train a model, save it in the run, and score the training data with held-out predictions.

Each training example is scored by a model variant that was not trained on it, so the reports estimate
performance on new data. To score new data, use `load_model` and the `predict` functions of `vocalog.models`.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from vocalog.models import activity, pronunciation, quality, speakers
from vocalog.models.linear import MAX_CLASSES, LinearModel
from vocalog.operators.audio import prepare_model_inputs
from vocalog.operators.phonemes import get_distinct_words, get_preferred_pronunciations
from vocalog.session import materialize, stage
from vocalog.sources.outputs import get_latest_run, new_run

MODEL_FILE = "model.json"


def load_model[T](
    spark: SparkSession, output: str, model_class: type[T] = LinearModel
) -> T:
    run = get_latest_run(spark, output)
    if run is None:
        raise FileNotFoundError(f"No model has been saved in {output}")
    return model_class(**run.read_json(MODEL_FILE))


def train_gender_classifier(
    rows: DataFrame,
    output: str,
    valid_ranges: speakers.Ranges = speakers.PLAUSIBLE_RANGES,
) -> DataFrame:
    """Predict the gender of each speaker with pitch data, using values within `valid_ranges`. Reports `accuracy`."""
    features = materialize(
        speakers.extract_voice_features(rows, valid_ranges).filter("has_pitch")
    )
    model = speakers.fit_speaker_classifier(features, "known_gender")
    predictions = speakers.predict_gender(features, model, held_out=True)
    with new_run(rows.sparkSession, output) as run:
        run.write_json(MODEL_FILE, asdict(model))
        run.write(
            predictions.select(
                "speaker_id", "known_gender", "p_female", "predicted_gender"
            )
        )
        run.write_report(
            "accuracy",
            speakers.accuracy(run.read(), "known_gender", "predicted_gender"),
        )
    return run.read()


def train_accent_classifier(
    rows: DataFrame,
    output: str,
    valid_ranges: speakers.Ranges = speakers.PLAUSIBLE_RANGES,
    max_accents: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each speaker's accent, using values within `valid_ranges`. Reports `accuracy` per accent."""
    features = materialize(speakers.extract_voice_features(rows, valid_ranges))
    model = speakers.fit_speaker_classifier(features, "known_accent", max_accents)
    predictions = speakers.predict_accent(features, model, held_out=True)
    with new_run(rows.sparkSession, output) as run:
        run.write_json(MODEL_FILE, asdict(model))
        run.write(
            predictions.select(
                "speaker_id", "known_accent", "predicted_accent", "confidence"
            )
        )
        run.write_report(
            "accuracy",
            speakers.accuracy(run.read(), "known_accent", "predicted_accent"),
        )
    return run.read()


def cluster_voice_types(rows: DataFrame, output: str, n_clusters: int = 8) -> DataFrame:
    """Cluster speakers by pitch, expressiveness and speaking rate. The model stores the scaling and centroids."""
    means = materialize(speakers.compute_voice_means(rows))
    model = speakers.fit_voice_clusters(means, n_clusters)
    with new_run(rows.sparkSession, output) as run:
        run.write_json(MODEL_FILE, asdict(model))
        run.write(means.withColumn("voice_type", model.voice_type()))
    return run.read()


def train_pesq_regressor(
    rows: DataFrame, output: str, ranges: quality.Ranges = quality.INPUT_RANGES
) -> DataFrame:
    """Predict perceived quality (PESQ) for each row with noise and reverberation measures. Reports RMSE as `error`."""
    model = quality.fit_pesq(rows, ranges)
    with new_run(rows.sparkSession, output) as run:
        run.write_json(MODEL_FILE, asdict(model))
        predictions = quality.predict_pesq(rows, model, held_out=True, ranges=ranges)
        run.write(predictions.select("utt_id", "pesq", "predicted_pesq"))
        run.write_report("error", quality.compute_rmse(run.read()))
    return run.read()


def train_speech_detector(
    clips: DataFrame, store: DataFrame, segments: DataFrame, output: str
) -> DataFrame:
    """Predict speech activity for each 20 ms frame. The run's table holds each clip's speech duration."""
    frame_measures = materialize(
        activity.measure_frames(prepare_model_inputs(clips, store))
    )
    features = stage(activity.extract_frame_features(frame_measures, segments))
    model = activity.fit_speech_detector(features)
    predictions = activity.detect_speech(features, model, held_out=True)
    with new_run(clips.sparkSession, output) as run:
        run.write_json(MODEL_FILE, asdict(model))
        run.write(activity.compute_speech_durations(predictions))
    return predictions.select("clip_id", "slice_no", "in_segment", "predicted_speech")


def train_pronunciation_model(
    rows: DataFrame, lexicon: DataFrame, output: str
) -> DataFrame:
    """Learn grapheme-to-phoneme rules and predict the phonemes of each word in the transcripts.

    The run holds the `rules` and a `supplement` of out-of-vocabulary words with the same schema as the lexicon.
    """
    known_pronunciations = get_preferred_pronunciations(lexicon)
    with new_run(rows.sparkSession, output) as run:
        run.write(pronunciation.learn_g2p_rules(known_pronunciations), name="rules")
        predictions = pronunciation.predict_phonemes(
            get_distinct_words(rows), run.read("rules"), held_out=True
        )
        joined = predictions.join(
            known_pronunciations.withColumnRenamed("phonemes", "known_phonemes"),
            "word",
            "left",
        )
        run.write(joined.select("word", "known_phonemes", "predicted_phonemes"))
        oov_words = run.read().filter(isnull("known_phonemes"))
        run.write(
            oov_words.selectExpr(
                "word", "1 AS variant_no", "predicted_phonemes AS phonemes"
            ),
            name="supplement",
        )
    return run.read()
