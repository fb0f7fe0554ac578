"""Tests for trained models: held-out accuracy, data leakage, and scoring with saved models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.helpers import create_df, decode_mono_signals, records, collect_sorted
from vocalog.models import activity, linear, pronunciation, quality, speakers
from vocalog.operators.audio import prepare_model_inputs
from vocalog.plans import learn
from vocalog.queries import learning
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.tables import read_table


@pytest.fixture
def utterances(spark, tables):
    return read_table(spark, tables, "utterances")


def test_fold_weights_match_least_squares_on_training_folds(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 2))
    y = 1 + x @ [2, -3] + rng.normal(size=300)
    df = create_df(
        spark, "unit long, a double, b double, y double", zip(range(300), *x.T, y)
    )
    model = linear.fit_regression(df, ["a", "b"], "y", "unit")
    folds = np.array(
        [
            fold
            for _, fold in collect_sorted(
                df, "unit", linear.assign_fold("unit", model.fold_seed)
            )
        ]
    )
    for fold, (weights,) in enumerate(model.weights):
        train_mask = folds != fold
        assert weights == pytest.approx(
            np.linalg.lstsq(np.c_[np.ones(300), x][train_mask], y[train_mask])[0],
            abs=1e-4,
        )


def test_singleton_class_does_not_leak_into_out_of_fold_prediction(spark):
    data = [(i, float(i % 2), "ab"[i % 2]) for i in range(40)] + [(40, 9.0, "rare")]
    data = create_df(spark, "unit long, x double, kind string", data)
    model = linear.fit_classifier(data, ["x"], "kind", "unit")
    singleton_df = data.where("unit = 40")
    assert collect_sorted(singleton_df, model.likeliest(model.scores())) == [("rare",)]
    assert collect_sorted(singleton_df, model.likeliest(model.scores("unit"))) == [
        ("b",)
    ]


def test_two_units_are_assigned_to_different_folds(spark):
    same_fold = spark.range(100).where(linear.assign_fold("id") == 0).take(2)
    df = create_df(
        spark,
        "unit long, x double, kind string",
        [(row.id, 1.0, label) for row, label in zip(same_fold, "ab")],
    )
    model = linear.fit_classifier(df, ["x"], "kind", "unit")
    assert collect_sorted(df, "kind", model.likeliest(model.scores("unit"))) == [
        ("a", "b"),
        ("b", "a"),
    ]


def test_gender_classifier(spark, utterances, output):
    predictions = learn.train_gender_classifier(utterances, output).toPandas()
    assert predictions.p_female.between(0, 1).all()
    assert (
        (predictions.p_female >= 0.5) == (predictions.predicted_gender == "female")
    ).all()
    labelled = predictions.dropna()
    accuracy = (labelled.known_gender == labelled.predicted_gender).mean()
    assert accuracy >= 0.85
    assert collect_sorted(get_latest_run(spark, output).report("accuracy"))[0] == (
        None,
        len(labelled),
        pytest.approx(accuracy),
    )

    test_df = utterances.limit(2).withColumns(
        {
            "speaker_id": col("utt_id"),
            "utterance_pitch_mean": expr("IF(utt_id % 2 = 0, 95D, 240D)"),
        }
    )
    scored = speakers.predict_gender(
        speakers.extract_voice_features(test_df), learn.load_model(spark, output)
    )
    assert collect_sorted(scored, col("speaker_id") % 2, "predicted_gender") == [
        (0, "male"),
        (1, "female"),
    ]


def test_accent_classifier(spark, utterances, output):
    predictions = learn.train_accent_classifier(utterances, output).toPandas()
    labelled = predictions.dropna()
    assert predictions.confidence.between(0, 1).all()
    assert set(predictions.predicted_accent) <= set(labelled.known_accent)
    majority_baseline = labelled.known_accent.value_counts(normalize=True).max()
    assert (
        labelled.known_accent == labelled.predicted_accent
    ).mean() >= majority_baseline + 0.15
    assert (
        get_latest_run(spark, output).report("accuracy").count()
        == labelled.known_accent.nunique() + 1
    )


def test_models_fall_back_to_defaults_without_training_labels(spark, odd, output):
    invalid_labels = {
        "gender": lit("other"),
        "accent": lit(""),
        "pesq": lit(float("nan")),
    }
    df = read_table(spark, odd, "utterances").withColumns(invalid_labels)
    assert set(
        collect_sorted(
            learn.train_gender_classifier(df, output), "p_female", "predicted_gender"
        )
    ) == {(0.5, "female")}
    assert set(
        collect_sorted(
            learn.train_accent_classifier(df, output), "predicted_accent", "confidence"
        )
    ) == {(None, None)}
    assert set(
        collect_sorted(learn.train_pesq_regressor(df, output), "pesq", "predicted_pesq")
    ) == {(None, 2.8)}


def test_voice_clustering(spark, utterances, output):
    clustered = learn.cluster_voice_types(utterances, output)
    points = clustered.toPandas().set_index("voice_type").drop(columns="speaker_id")
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(level=0).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert set(points.index) == set(range(8))
    assert (distances.argmin(axis=1) == points.index).mean() >= 0.95
    assert (
        distances[range(len(points)), points.index].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )
    saved_model = learn.load_model(spark, output, speakers.VoiceClusters)
    assert clustered.where(saved_model.voice_type() != col("voice_type")).isEmpty()


def test_pesq_regressor(spark, utterances, output):
    predictions = learn.train_pesq_regressor(utterances, output).toPandas()
    assert predictions.predicted_pesq.between(1, 4.6).all()
    rmse = np.sqrt(((predictions.pesq - predictions.predicted_pesq) ** 2).mean())
    assert rmse <= 0.6 * predictions.pesq.std(ddof=0)
    assert get_latest_run(spark, output).report("error").first().rmse == pytest.approx(
        rmse
    )

    unscored = create_df(
        spark,
        "snr double, c50 double, pesq double",
        [(15.0, 30.0, None), (70.0, 59.0, None)],
    )
    scored = quality.predict_pesq(unscored, learn.load_model(spark, output))
    (_, noisy_pesq), (_, clean_pesq) = collect_sorted(scored, "snr", "predicted_pesq")
    assert noisy_pesq < 2.5 < 3.5 < clean_pesq


def assert_slices_are_labelled(predictions, data_dir):
    segments = records(data_dir, "voice_segments")
    expected = []
    for clip_id, (sample_rate, samples) in sorted(
        decode_mono_signals(data_dir).items()
    ):
        intervals = [
            (segment["seg_start"], segment["seg_end"])
            for segment in segments
            if segment["clip_id"] == clip_id
        ]
        expected += [
            (clip_id, i, any(start <= (i + 0.5) / 50 < end for start, end in intervals))
            for i in range(len(samples) * 50 // sample_rate)
        ]
    assert collect_sorted(predictions, "clip_id", "slice_no", "in_segment") == expected


def test_speech_detector(spark, tables, output):
    clips, audio_files, segments = (
        read_table(spark, tables, name)
        for name in ("clips", "audio_files", "voice_segments")
    )
    predictions = learn.train_speech_detector(clips, audio_files, segments, output)
    assert_slices_are_labelled(predictions, tables)
    frames = predictions.toPandas()
    assert (frames.in_segment == frames.predicted_speech).groupby(
        frames.in_segment
    ).mean().mean() >= 0.8
    (speech_seconds,) = (
        get_latest_run(spark, output).read().agg(F.sum("speech_duration")).first()
    )
    assert speech_seconds == pytest.approx(frames.predicted_speech.sum() / 50)

    unlabelled = activity.extract_frame_features(
        activity.measure_frames(prepare_model_inputs(clips, audio_files))
    )
    detected = activity.detect_speech(unlabelled, learn.load_model(spark, output))
    assert detected.where("predicted_speech").count() == pytest.approx(
        frames.predicted_speech.sum(), rel=0.05
    )


def test_speech_detector_on_edge_case_clips(spark, odd):
    assert_slices_are_labelled(learning.learn_voice_activity(spark, odd).dropna(), odd)


def test_pronunciation_model(spark, tables, utterances, output):
    predictions = learn.train_pronunciation_model(
        utterances, read_table(spark, tables, "lexicon"), output
    )
    edit_distance, reference_length, n_oov, n_missing_predictions = (
        predictions.selectExpr(
            "sum(levenshtein(known_phonemes, predicted_phonemes))",
            "sum(length(known_phonemes))",
            "count_if(known_phonemes IS NULL)",
            "count_if(predicted_phonemes IS NULL)",
        ).first()
    )
    assert edit_distance <= 0.15 * reference_length and n_missing_predictions == 0
    assert get_latest_run(spark, output).read("supplement").count() == n_oov > 0


def test_held_out_pronunciation_excludes_own_lexicon_entry(spark):
    entries = [
        (a + b + c, (a + b + c).upper()) for a in "bdg" for b in "aio" for c in "mns"
    ] + [("q", "kw"), ("h", "")]
    rules = pronunciation.learn_g2p_rules(
        create_df(spark, "word string, phonemes string", entries)
    ).checkpoint()
    words = create_df(spark, "word string", [("q",), ("dim",), ("gaz",)])
    assert collect_sorted(pronunciation.predict_phonemes(words, rules)) == [
        ("dim", "DIM"),
        ("gaz", "GAz"),
        ("q", "kw"),
    ]
    assert ("q", "q") in collect_sorted(
        pronunciation.predict_phonemes(words, rules, held_out=True)
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.infer_speaker_gender,
        learning.classify_speaker_accent,
        learning.cluster_speaker_voices,
        learning.predict_missing_pesq,
        learning.learn_pronunciations,
    ],
)
def test_all_edge_case_rows_get_a_prediction(spark, odd, query):
    rows = query(spark, odd).collect()
    assert len({row[0] for row in rows}) == len(rows) > 0
    assert all(row[-1] is not None and row[-1] == row[-1] for row in rows)
