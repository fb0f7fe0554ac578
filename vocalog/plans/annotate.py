"""Jobs that annotate clips with speech measures."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from vocalog import vocabulary
from vocalog.operators import acoustics
from vocalog.operators.annotation import annotate
from vocalog.operators.audio import AudioSource
from vocalog.operators.columns import require_columns
from vocalog.operators.joins import SizedTable, lookup_join, measured
from vocalog.operators.layout import rebalance_for_write
from vocalog.operators.phonemes import compute_word_rates
from vocalog.operators.quantiles import label_by_group_quantiles
from vocalog.operators.statistics import find_missing_columns
from vocalog.plans import update
from vocalog.plans.inference import score_audio
from vocalog.session import materialize, stage
from vocalog.sources.outputs import new_run
from vocalog.sources.shards import POSITION_COLUMN

ModelOutput = tuple[DataFrame | None, DataFrame | None]

_WORD_RATE_INPUT_COLUMNS = ("text", "file_name")


def require_tracks_or_models(
    tracks: DataFrame | None, models: acoustics.AcousticModels
) -> None:
    if tracks is None and not models.given:
        raise ValueError(
            "Pitch, noise and quality come from your own models: give their tracks, or the models to run"
        )


def resolve_model_output(
    clips: DataFrame,
    store: AudioSource | None,
    tracks: DataFrame | None,
    segments: DataFrame | None,
    models: acoustics.AcousticModels,
    output: str,
) -> ModelOutput:
    """Return the provided tracks and segments, or compute them with the models and save them to `<output>/scores`."""
    if not models.given:
        return tracks, segments
    if tracks is not None:
        raise ValueError("Give either stored tracks or models to run")
    tracks, detected_segments_df = score_audio(clips, store, models, f"{output}/scores")
    return tracks, detected_segments_df if segments is None else segments


def annotate_corpus(
    clips: DataFrame,
    tracks: DataFrame | None,
    segments: DataFrame | None,
    lexicon: DataFrame,
    output: str,
    *,
    store: AudioSource | None = None,
    by: Literal["shard", "split"] = "shard",
    audio_column: str = "audio",
    text_column: str = "text",
    with_quality: bool = True,
) -> DataFrame:
    """Write the annotated clips without audio, partitioned by shard or split."""
    column_kwargs = {"audio_column": audio_column, "text_column": text_column}
    annotated_df = annotate(
        clips,
        tracks,
        segments,
        lexicon,
        store=store,
        with_quality=with_quality,
        **column_kwargs,
    )
    with new_run(clips.sparkSession, output) as run:
        run.write(rebalance_for_write(annotated_df, [by]), by=[by])
    return run.read()


def relabel_word_rate(
    spark: SparkSession, folder: str, listing: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Replace `speaking_rate` in a folder's shards with labels for seven quantile bins of words per second.

    The numeric rate is added as `computed_rate`. Shards with no text or no file names are left unchanged and reported
    in `skipped_shards`. Shards whose rates are already up to date are not rewritten. Missing and unreadable files are
    reported in `audio_problems`. Returns `shard`, both rate columns and the `keep` columns of the processed rows.
    """
    shards = update.open_shards(spark, folder)
    column_presence_df = shards.filled(_WORD_RATE_INPUT_COLUMNS)
    skipped_shards = (
        None
        if column_presence_df is None
        else _find_shards_missing_inputs(column_presence_df)
    )
    df = (shards.sparing(skipped_shards) if skipped_shards else shards).read()
    rate_columns = ["computed_rate", "speaking_rate"]
    missing_columns = {
        name: lit(None).cast("string")
        for name in ("text", "file_name", *keep)
        if name not in df.columns
    }
    stored_values = struct(
        POSITION_COLUMN, *(name for name in rate_columns if name in df.columns)
    ).alias("_stored")
    keyed_df = df.withColumns(missing_columns).withColumn(
        "utt_id", struct(stored_values, *keep)
    )
    binned_df, reports = _compute_word_rate_bins(keyed_df, listing, skipped_shards)
    binned_df = materialize(binned_df)
    update.update_shard_values(
        shards,
        binned_df.select(
            "utt_id._stored.*", struct(*rate_columns).alias(update.VALUES_COLUMN)
        ),
        reports,
    )
    return binned_df.select(
        *(f"utt_id.{name}" for name in keep), "shard", *rate_columns
    )


def write_word_rates(
    tagged_df: DataFrame, listing: DataFrame, output: str
) -> DataFrame:
    """Pipeline variant of `relabel_word_rate` that writes all rows as one table. Skipped shards keep their labels."""
    require_columns(
        tagged_df,
        ["utt_id", "shard", "text", "file_name", "speaking_rate"],
        "The word rate",
    )
    # Null join keys never match, so rows without a shard are binned together under an empty shard name.
    tagged_df = tagged_df.fillna("", ["shard"])
    binned_df, reports = _compute_word_rate_bins(tagged_df, listing)
    new_rates_df = binned_df.select(
        "utt_id", "computed_rate", col("speaking_rate").alias("_class")
    )
    joined_df = lookup_join(
        tagged_df.drop("computed_rate"), new_rates_df, ["utt_id"], spread_by=None
    )
    updated_df = joined_df.withColumn(
        "speaking_rate", coalesce("_class", "speaking_rate")
    ).drop("_class")
    with new_run(tagged_df.sparkSession, output) as run:
        run.write(updated_df)
        for name, report_df in reports.items():
            run.write_report(name, report_df)
    return run.read()


def _find_shards_missing_inputs(df: DataFrame) -> SizedTable:
    shards_df = find_missing_columns(df, {"word_rate": _WORD_RATE_INPUT_COLUMNS})
    return measured(shards_df.filter("NOT ready").select("shard", "lacking"))


def _compute_word_rate_bins(
    df: DataFrame, listing: DataFrame, skipped_shards: SizedTable | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    # Stage the input so that the following passes do not each reopen every shard.
    df = stage(df.select("utt_id", "shard", *_WORD_RATE_INPUT_COLUMNS))
    skipped_shards = skipped_shards or _find_shards_missing_inputs(df)
    rates_df = materialize(
        compute_word_rates(
            lookup_join(df, skipped_shards, ["shard"], "left_anti", spread_by="utt_id"),
            listing,
        )
    )
    binned_df = label_by_group_quantiles(
        rates_df, "computed_rate", "speaking_rate", vocabulary.RATE_CLASSES, "shard"
    )
    problems_df = rates_df.filter(isnotnull("audio_problem")).select(
        "shard", "path", "audio_problem"
    )
    return binned_df, {
        "skipped_shards": skipped_shards.rows,
        "audio_problems": problems_df,
    }
