"""Count-based grapheme-to-phoneme (G2P) rules learned from a lexicon.

Each entry's phonemes are first aligned to its letters. A rule maps a letter in context to its most frequent
sound, and words are predicted letter by letter using the widest context that has a rule. Each fold is
aligned using only its own counts, so held-out words cannot leak into training.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    expr,
    floor,
    length,
    lit,
    log,
    map_from_entries,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from vocalog.models.linear import N_FOLDS, assign_fold
from vocalog.operators.joins import lookup_join
from vocalog.session import materialize

# Number of (left, right) context letters, from the widest window down to no context.
CONTEXT_WINDOWS = ((2, 2), (1, 1), (0, 0))
_MAX_CONTEXT_WIDTH = 2
# Rate at which the co-occurrence weight of a letter and a symbol decays with their distance in the word.
_PROXIMITY_WEIGHT = 8.0
_UNSEEN_SCORE = -5.0
_SECOND_SYMBOL_PENALTY = 0.3


def _split_characters(column: str) -> Column:
    return regexp_extract_all(column, lit("(?s)."), 0)


def _repartition_by_word(words: DataFrame) -> DataFrame:
    """Partition by word across all cores, so that exploded letters can be regrouped without a shuffle."""
    return materialize(words).repartition(
        words.sparkSession.sparkContext.defaultParallelism, "word"
    )


def _compute_alignment_scores(letters: DataFrame) -> DataFrame:
    """For each fold and letter, map each nearby symbol to its pointwise mutual information with the letter."""
    relative_position = (col("place") + 0.5) / length("word")
    center_index = floor(relative_position * length("phonemes")).cast("int")
    weight = exp(
        -_PROXIMITY_WEIGHT
        * F.abs(relative_position - (col("near") + 0.5) / length("phonemes"))
    )
    counts = (
        letters.withColumn(
            "near", explode(sequence(center_index - 1, center_index + 1))
        )
        .filter(col("near").between(0, length("phonemes") - 1))
        .groupBy(
            "fold",
            "letter",
            substr("phonemes", col("near") + 1, lit(1)).alias("symbol"),
        )
        .agg(F.sum(weight).alias("weight"))
    )

    def sum_weights(*keys: str) -> Column:
        return F.sum("weight").over(Window.partitionBy("fold", *keys))

    scored = counts.withColumn(
        "score",
        log(
            col("weight")
            * sum_weights()
            / sum_weights("letter")
            / sum_weights("symbol")
        ),
    )
    return scored.groupBy("fold", "letter").agg(
        map_from_entries(collect_list(struct("symbol", "score"))).alias("affinity")
    )


def _find_best_alignment(scores: list[list[float]]) -> list[int]:
    """Find the monotonic alignment of symbols to letters that maximizes the sum of `scores[letter][symbol]`.

    Returns the start offset of each letter's symbols, followed by the total number of symbols.
    """
    n_symbols = len(scores[0])
    best_paths = [(0.0, ())] + [(-math.inf, ())] * n_symbols
    for letter_scores in scores:
        next_paths, emitting_path = [], (-math.inf, ())
        for offset, (total, starts) in enumerate(best_paths):
            silent_path = (total, (*starts, offset))
            next_paths.append(max(silent_path, emitting_path))
            if offset < n_symbols:
                path_score, path_starts = max(
                    silent_path,
                    (emitting_path[0] - _SECOND_SYMBOL_PENALTY, emitting_path[1]),
                )
                emitting_path = (path_score + letter_scores[offset], path_starts)
        best_paths = next_paths
    return [*best_paths[-1][1], n_symbols]


def _align_entries(entries: DataFrame) -> DataFrame:
    """Align entries and return one row per letter, with `word`, `fold`, `place` (its index) and `sound`."""

    @arrow_udf("array<int>")
    def align_symbols(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [_find_best_alignment(matrix) for matrix in matrices.to_pylist()],
            pa.list_(pa.int32()),
        )

    letters = entries.select(
        "*", posexplode(_split_characters("word")).alias("place", "letter")
    )
    scores = transform(
        _split_characters("phonemes"),
        lambda symbol: coalesce(try_element_at("affinity", symbol), lit(_UNSEEN_SCORE)),
    )
    position, starts = col("place"), col("starts")
    return (
        lookup_join(
            letters,
            _compute_alignment_scores(letters),
            ["fold", "letter"],
            spread_by="word",
        )
        .groupBy("word", "phonemes", "fold")
        .agg(
            sort_array(collect_list(struct(position, scores.alias("scores")))).alias(
                "rows"
            )
        )
        .withColumn("starts", align_symbols("rows.scores"))
        .withColumn("place", explode(sequence(lit(0), length("word") - 1)))
        .withColumn(
            "sound",
            substr(
                "phonemes",
                starts[position] + 1,
                starts[position + 1] - starts[position],
            ),
        )
        .select("word", "fold", "place", "sound")
    )


def _letter_contexts() -> Column:
    """Return the contexts of the letter at `place` in `word`, widest first. Each window has a distinct length."""
    padded = concat(
        lit(" " * _MAX_CONTEXT_WIDTH), "word", lit(" " * _MAX_CONTEXT_WIDTH)
    )
    return array(
        *(
            substr(
                padded,
                col("place") + (_MAX_CONTEXT_WIDTH + 1 - left),
                lit(left + 1 + right),
            )
            for left, right in CONTEXT_WINDOWS
        )
    )


def learn_g2p_rules(pronunciations: DataFrame) -> DataFrame:
    """Learn one rule per `context`. `sounds` has an entry per held-out fold, then one learned from all words."""
    entries = _repartition_by_word(pronunciations.filter(col("word") != "")).withColumn(
        "fold", assign_fold("word")
    )
    folds = range(N_FOLDS + 1)
    counts = (
        _align_entries(entries)
        .select("fold", "sound", explode(_letter_contexts()).alias("context"))
        .groupBy("context", "sound")
        .agg(
            *(expr(f"nullif(count_if(fold != {fold}), 0) AS n{fold}") for fold in folds)
        )
    )
    most_frequent_sounds = (
        expr(f"max_by(sound, IF(n{fold} > 0, struct(n{fold}, sound), NULL))")
        for fold in folds
    )
    return counts.groupBy("context").agg(array(*most_frequent_sounds).alias("sounds"))


def predict_phonemes(
    words: DataFrame, rules: DataFrame, held_out: bool = False
) -> DataFrame:
    """Return `predicted_phonemes` for distinct words. Letters without a matching rule pass through unchanged."""
    letters = _repartition_by_word(words).select(
        "word", posexplode(_split_characters("word")).alias("place", "letter")
    )
    contexts = letters.select(
        "*", posexplode(_letter_contexts()).alias("narrowness", "context")
    )
    sound = col("sounds")[assign_fold("word") if held_out else lit(N_FOLDS)]
    widest_match = min_by(sound, when(sound.isNotNull(), col("narrowness")))
    return (
        lookup_join(contexts, rules, ["context"], spread_by="word")
        .groupBy("word", "place", "letter")
        .agg(coalesce(widest_match, col("letter")).alias("sound"))
        .groupBy("word")
        .agg(sort_array(collect_list(struct("place", "sound"))).alias("letters"))
        .select("word", array_join("letters.sound", "").alias("predicted_phonemes"))
    )
