"""Convert transcripts to phonemes and compute speaking rates."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from vocalog.functions import paths, text, wav
from vocalog.functions.numbers import present
from vocalog.operators.joins import SizedTable, lookup_join, measured, salted_join

# Replaces a speech duration of 0 to avoid division by zero.
MIN_DURATION_SECONDS = 0.01


def get_preferred_pronunciations(lexicon_df: DataFrame) -> DataFrame:
    """Return one row per `word` with the `phonemes` of its lowest-numbered variant."""
    return lexicon_df.groupBy("word").agg(
        min_by("phonemes", "variant_no").alias("phonemes")
    )


def _lookup_phonemes_by_broadcast(
    df: DataFrame, pronunciations: SizedTable
) -> DataFrame:
    """Look up phonemes in a broadcast lexicon with a vectorized Arrow UDF, avoiding a shuffle."""
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(
        pronunciations.rows.toArrow().combine_chunks()
    )

    @arrow_udf("array<string>")
    def lookup_phonemes(words: pa.Array) -> pa.Array:
        indices = pc.index_in(words.values, broadcast_lexicon.value["word"])
        return type(words).from_arrays(
            words.offsets,
            broadcast_lexicon.value["phonemes"].take(indices).combine_chunks(),
        )

    return df.withColumn("_sounds", lookup_phonemes("_words"))


def _lookup_phonemes_by_join(
    df: DataFrame, pronunciations: SizedTable, row_key: str
) -> DataFrame:
    tokens_df = df.select(row_key, posexplode("_words").alias("place", "word"))
    ordered_phonemes = sort_array(collect_list(struct("place", "phonemes")))["phonemes"]
    phonemes_df = (
        lookup_join(tokens_df, pronunciations, ["word"], spread_by=row_key)
        .groupBy(row_key)
        .agg(ordered_phonemes.alias("_sounds"))
    )
    return df.join(phonemes_df, row_key, "left").withColumn(
        "_sounds", coalesce("_sounds", "_words")
    )


def with_phonemes(
    df: DataFrame, lexicon_df: DataFrame, row_key: str, text_col: str = "text"
) -> DataFrame:
    """Add `phonemes`, `n_words` and `n_unknown`. `row_key` must be unique in `df`.

    `phonemes` is the lowercased text with each lexicon word replaced by its phonemes; the rest is unchanged.
    A join requires exploding rows into words and shuffling all text to reassemble them, so it is
    used only when the lexicon is too large to broadcast.
    """
    transcript = coalesce(text_col, lit(""))
    pronunciations = measured(get_preferred_pronunciations(lexicon_df))
    tokenized_df = df.withColumn("_words", text.words(transcript))
    phonemes_df = (
        _lookup_phonemes_by_broadcast(tokenized_df, pronunciations)
        if pronunciations.fits
        else _lookup_phonemes_by_join(tokenized_df, pronunciations, row_key)
    )

    def build_segment(separator: Column, i: Column) -> Column:
        return concat(separator, coalesce(get("_sounds", i), get("_words", i), lit("")))

    output_cols = {
        "phonemes": concat_ws("", transform(text.gaps(transcript), build_segment)),
        "n_words": array_size("_words"),
        "n_unknown": array_size(F.filter("_sounds", isnull)),
    }
    return phonemes_df.withColumns(output_cols).drop("_words", "_sounds")


def phoneme_rate_over_speech(
    phonemes: Column | str, speech_duration: Column | str
) -> Column:
    """Return phonemes per second of detected speech, or null if the duration is missing."""
    seconds = present(speech_duration)
    return length(phonemes) / when(seconds == 0, MIN_DURATION_SECONDS).otherwise(
        seconds
    )


def phoneme_rate_over_audio(phonemes: Column | str, duration: Column | str) -> Column:
    """Return phonemes per second of audio, or null if the duration is zero or missing."""
    return try_divide(length(phonemes), duration)


def get_distinct_words(df: DataFrame) -> DataFrame:
    return df.select(explode(text.words("text")).alias("word")).distinct()


def find_oov_words(df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words with their occurrence, utterance and speaker counts."""
    tokens_df = df.select(
        "utt_id", "speaker_id", explode(text.words("text")).alias("word")
    )
    oov_df = lookup_join(
        tokens_df,
        lexicon_df.select("word").distinct(),
        ["word"],
        "left_anti",
        spread_by="utt_id",
    )
    speaker_counts_df = (
        oov_df.groupBy("word", "speaker_id", "utt_id")
        .count()
        .groupBy("word", "speaker_id")
        .agg(F.sum("count").alias("n_occurrences"), count("*").alias("n_utterances"))
    )
    return speaker_counts_df.groupBy("word").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        F.sum("n_utterances").alias("n_utterances"),
        count("speaker_id").alias("n_speakers"),
    )


def compute_word_rates(df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Compute each row's `computed_rate` in words per second of its exported audio file at `path`.

    The rate is 0 if the duration is zero or `audio_problem` is 'absent' or 'unreadable'.
    `listing_df` must contain each file's duration in `seconds` or its raw WAV `header`.
    """
    seconds = (
        col("seconds")
        if "seconds" in listing_df.columns
        else wav.header_duration(col("header"))
    )
    durations_df = listing_df.select(
        "path", seconds.alias("seconds"), lit(True).alias("listed")
    )
    word_counts_df = df.select(
        "utt_id",
        "shard",
        paths.export_file_path(col("file_name")).alias("path"),
        text.count_tokens("text").alias("n"),
    )
    return salted_join(
        word_counts_df, durations_df.distinct(), ["path"], spread_by="utt_id"
    ).select(
        "utt_id",
        "shard",
        "path",
        coalesce(try_divide("n", "seconds"), lit(0.0)).alias("computed_rate"),
        when(isnull("listed"), "absent")
        .when(isnull("seconds"), "unreadable")
        .alias("audio_problem"),
    )
