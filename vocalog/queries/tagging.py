"""Queries that fit bins and map measures to labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vocalog.functions.bins import bin_index
from vocalog.functions.numbers import present
from vocalog.measures import (
    BASIC_MEASURES,
    DISTORTION,
    SPEECH_MONOTONY,
    NOISE,
    PITCH,
    QUALITY,
    REVERBERATION,
    ROW_COLUMNS,
    ROW_MEASURES,
    SPEAKING_RATE,
    BinningScheme,
)
from vocalog.operators import binning, quantiles, refinement, speakers, tagging
from vocalog.operators.joins import lookup_join
from vocalog.plans import tag
from vocalog.session import new_temp_folder
from vocalog.sources.tables import read_settings, read_table

LEADING_SPLIT = "train"
NEW_SHARDS_SINCE = datetime(2025, 3, 15, tzinfo=UTC)


def tag_corpora(spark: SparkSession, tables: str) -> DataFrame:
    """Assign all seven labels using bins fitted on the combined training splits of all corpora."""
    utterances_df = read_table(spark, tables, "utterances")
    scheme = read_settings(spark, tables).scheme("v2", saved_edges=False)
    tagged_df = tag.tag_table(
        utterances_df,
        scheme,
        new_temp_folder(spark, "tagged"),
        ["corpus", "split"],
        LEADING_SPLIT,
    )
    return tagged_df.select("utt_id", "corpus", "split", *scheme.label_columns)


def tag_each_shard(spark: SparkSession, tables: str) -> DataFrame:
    """Assign labels using bins fitted separately on each shard."""
    scheme = (
        read_settings(spark, tables).scheme("v1", saved_edges=False).without_quality()
    )
    tagged_df = tag.tag_each_shard(
        read_table(spark, tables, "utterances"),
        scheme,
        new_temp_folder(spark, "tagged"),
    )
    return tagged_df.select("utt_id", "shard", *scheme.label_columns)


def tag_with_saved_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Assign labels using saved bin edges, since fine-tuning requires labels consistent with earlier corpora."""
    scheme = read_settings(spark, tables).scheme("v2").without_pitch()
    tagged_df = tag.tag_table(
        read_table(spark, tables, "utterances"),
        scheme,
        new_temp_folder(spark, "tagged"),
    )
    return tagged_df.select("utt_id", "shard", *scheme.label_columns)


def fit_bin_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Fit bin edges for later runs, using outlier tolerances suited to the v2 labels."""
    scheme = read_settings(spark, tables).scheme("v2", saved_edges=False)
    scheme = scheme.with_tolerances(
        speaking_rate=5.5, reverberation=8.0, speech_monotony=2.0, pitch=1.5
    )
    return tag.fit_edges(
        read_table(spark, tables, "utterances"),
        scheme,
        new_temp_folder(spark, "edges"),
        LEADING_SPLIT,
    )


def fit_edges_by_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Fit variable-width bins for measures that are too skewed for equal-width bins."""
    n_bins = {REVERBERATION: 5, SPEECH_MONOTONY: 5, DISTORTION: 6, QUALITY: 6}
    utterances_df = read_table(spark, tables, "utterances")
    return tag.fit_uneven_edges(
        utterances_df, n_bins, new_temp_folder(spark, "edges"), LEADING_SPLIT
    )


def noise_labels_lower_range(spark: SparkSession, tables: str) -> DataFrame:
    """Assign noise labels using bins with a fixed 20 dB lower bound, regardless of the minimum observed SNR."""
    scheme = BinningScheme().only(NOISE).with_lower_bounds(noise=20.0)
    return tagging.tag(read_table(spark, tables, "utterances"), scheme).select(
        "utt_id", "noise"
    )


def speaker_pitch_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each speaker's pitch relative to other speakers of the same gender."""
    return tagging.label_speakers(
        read_table(spark, tables, "utterances"), BinningScheme()
    )


def pitch_with_saved_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Tag each utterance with its speaker's pitch label using saved bin edges."""
    scheme = read_settings(spark, tables).scheme("v2").only(PITCH)
    return tagging.tag(read_table(spark, tables, "utterances"), scheme).select(
        "utt_id", "speaker_id", "pitch"
    )


def select_low_pitched_fast_speech(spark: SparkSession, tables: str) -> DataFrame:
    """Select utterances above the middle speaking rate bin from speakers below their gender's middle pitch bin."""
    utterances_df = read_table(spark, tables, "utterances")
    scheme = read_settings(spark, tables).scheme("v2")
    low_pitch_speakers_df = (
        speakers.aggregate_speaker_pitch(utterances_df)
        .filter(speakers.pitch_bin(scheme) <= 2)
        .select("speaker_id", "mean_pitch")
    )
    fast_speech_df = utterances_df.filter(
        bin_index(present(SPEAKING_RATE.column), scheme.edges[SPEAKING_RATE.edges_key])
        >= 4
    )
    selected_df = lookup_join(
        fast_speech_df,
        low_pitch_speakers_df,
        ["speaker_id"],
        "inner",
        spread_by="utt_id",
    )
    return selected_df.select("utt_id", "speaker_id", "mean_pitch", "speaking_rate")


def retag_after_new_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labels of existing rows that change when bins are refitted to include new shards."""
    utterances_df = read_table(spark, tables, "utterances")
    output_path = new_temp_folder(spark, "retagged")
    scheme = (
        read_settings(spark, tables)
        .scheme("v1", saved_edges=False)
        .only(*BASIC_MEASURES)
    )
    is_new = col("received_at") >= NEW_SHARDS_SINCE
    tag.add_and_retag(utterances_df.filter(~is_new), scheme, output_path)
    return tag.add_and_retag(utterances_df.filter(is_new), scheme, output_path).select(
        "utt_id", "measure", "old_label", "new_label"
    )


def sigma_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the outliers in the training splits that are excluded from bin fitting."""
    train_df = tagging.filter_fit_splits(
        read_table(spark, tables, "utterances"), LEADING_SPLIT
    )
    return binning.find_outliers(train_df, BASIC_MEASURES)


def sigma_clip_until_stable(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-corpus value ranges by iterative sigma clipping, so extreme outliers do not mask smaller ones."""
    return refinement.iterative_sigma_clip(
        read_table(spark, tables, "utterances"), BASIC_MEASURES, ["corpus"]
    )


def measure_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute histograms of each measure over the training splits, with and without outliers."""
    train_df = tagging.filter_fit_splits(
        read_table(spark, tables, "utterances"), LEADING_SPLIT
    )
    return binning.histograms(train_df, ROW_MEASURES)


def speaker_pitch_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute histograms of speaker mean pitch per gender, with and without outliers."""
    return speakers.compute_pitch_histograms(read_table(spark, tables, "utterances"))


def mixed_voice_speakers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag speaker IDs that appear to cover both a low-pitched and a high-pitched voice."""
    return refinement.split_voices(read_table(spark, tables, "utterances"))


def quantile_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact edges of seven equal-frequency bins for each measure."""
    return quantiles.compute_quantile_edges(
        read_table(spark, tables, "utterances"), ROW_COLUMNS, n_classes=7
    )


def approx_rate_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label speaking rate using seven approximately equal-frequency bins, with edges computed in a single pass."""
    labelled_df = tag.label_rate_approximately(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "edges")
    )
    return labelled_df.select("utt_id", col("speaking_rate").alias("rate"), "label")


def approx_corpus_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles per corpus and measure from stored per-shard sketches."""
    return tag.update_quantile_summaries(
        read_table(spark, tables, "utterances"), new_temp_folder(spark, "sketches")
    )
