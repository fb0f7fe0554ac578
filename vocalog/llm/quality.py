"""Document quality filtering: fixed thresholds, followed by outlier detection per language and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    col,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    rint,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from vocalog.llm.documents import WHITESPACE_CHARS, let, row_key, text_of, words
from vocalog.llm.places import row_position, ensure_row_positions, replicate_rows
from vocalog.llm.robust import McdEstimator
from vocalog.operators.joins import lookup_join
from vocalog.session import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_START_INDEX_BITS = 32
# Statistics are rounded to multiples of this step so that sums are exact and the fits do not depend on row order.
_GRID_STEP = 1 / 1024


def evaluate_quality(
    docs: DataFrame, support: float = 0.75, tail: float = 0.02, max_steps: int = 30
) -> DataFrame:
    """Return one row per input row with the `compute_text_statistics` counts, `base_failed`, `distance` and `kept`.

    A document fails the base rules if it has fewer than 10 words (including null and empty text) or more than 20%
    repeated words. The rest are used to fit a robust centre and scatter of six statistics per language and source,
    based on the `support` fraction of the group's texts. The statistics are much more heavy-tailed than a normal
    distribution, so the Mahalanobis `distance` threshold comes from Chebyshev's inequality: no distribution with that
    centre and scatter has more than a `tail` fraction beyond it. A text exactly at the threshold is kept.

    Null is treated as a regular language or source value. Each distinct text counts once in a fit, so duplicate texts
    and rows cannot bias it and all get the same result. A group with no more texts than the number of statistics plus
    one has no outliers; `distance` is null if the whole group fails the base rules. Other columns are not read, and
    empty input gives empty output. A task holds one text and its words in memory at a time.
    """
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    statistics = stage(compute_text_statistics(docs)).withColumn("base_failed", failed)
    features, sampling_variances = zip(*_transformed_statistics())
    point = array(*(rint(feature / _GRID_STEP) * _GRID_STEP for feature in features))
    doc_points = statistics.withColumns(
        {"group": struct("lang", "source"), "point": point}
    )

    estimator = McdEstimator(len(features), support, max_steps)
    agg_exprs = count_distinct("text_hash").alias("weight"), F.max(
        array(*sampling_variances)
    ).alias("chance")
    points = stage(
        doc_points.filter(~col("base_failed")).groupBy("group", "point").agg(*agg_exprs)
    )
    fits = estimator.fit(points, _compute_ridge_terms(points, len(features)))
    threshold = (len(features) / tail) ** 0.5
    distance = when(
        col("centre").isNotNull(), F.round(sqrt(estimator.squared_distance), 6)
    )
    return (
        lookup_join(doc_points, fits, ["group"], spread_by="row_key")
        .select(
            "row_key.doc_id",
            *statistics.drop("text_hash").columns,
            distance.alias("distance"),
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= threshold))
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns. Duplicate rows are kept or dropped together."""
    docs = ensure_row_positions(docs)
    return replicate_rows(docs, evaluate_quality(docs, **options))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text, alongside `row_key`, `place`, `lang`, `source` and `text_hash`.

    `word_chars` counts the characters in words, `n_lines` the non-blank lines, `n_dup_lines` those that duplicate an
    earlier line, and `n_repeat_words` the words covered by a 5-gram that occurs more than once.
    """
    text = col("text")
    texts = docs.select(
        row_key("lang", "source"),
        row_position(docs),
        "lang",
        "source",
        text_of().alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[\p{N}\p{P}\p{S}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    metadata_cols = *texts.drop("text").columns, xxhash64(text).alias("text_hash")
    return tokenized.select(
        *metadata_cols, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes need a string comparison."""
    n_ngrams = size(tokens) - (WINDOW_WORDS - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    def find_candidates(hashes: Column) -> Column:
        # Pack half of the hash (high bits) and the start index into one long, which sorts much faster than a struct.
        packed = transform(
            hashes, lambda value, start: shiftleft(value, _START_INDEX_BITS) + start
        )
        hash_matches = _filter_duplicates_by_key(
            packed, lambda entry: shiftright(entry, _START_INDEX_BITS)
        )
        return transform(
            hash_matches,
            lambda entry: entry.bitwiseAND(2**_START_INDEX_BITS - 1).cast("int"),
        )

    def verify_candidates(starts: Column) -> Column:
        ngrams = transform(
            starts,
            lambda i: struct(
                concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("at")
            ),
        )
        return sort_array(
            _filter_duplicates_by_key(ngrams, lambda entry: entry["text"])["at"]
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, k: least(get(starts, k + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda total, n: total + n)

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == n_ngrams
        return when(all_distinct, 0).otherwise(
            let(verify_candidates(find_candidates(hashes)), count_covered_words)
        )

    ngram_hashes = transform(
        sequence(lit(0), n_ngrams - 1), lambda start: xxhash64(*get_ngram(start))
    )
    return when(n_ngrams < 2, 0).otherwise(let(ngram_hashes, count_from_hashes))


def _filter_duplicates_by_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Entries must sort primarily by that key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, k: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, k - 1))) | (
                key(entry) == key(get(sorted_entries, k + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _transformed_statistics() -> list[tuple[Column, Column]]:
    """Return each transformed statistic with its approximate sampling variance, given the text's length.

    The transforms are variance-stabilising: log for the ratio and arcsine square root for the proportions.
    """

    def transform_proportion(
        count_col: str, total_col: str, variance_scale: int = 1
    ) -> tuple[Column, Column]:
        n = greatest(col(total_col), lit(1))
        return asin(sqrt(col(count_col) / n)), variance_scale / (4 * n)

    return [
        (
            log((col("word_chars") + 1) / (col("n_words") + 1)),
            1 / (col("word_chars") + 1),
        ),
        transform_proportion("n_symbols", "word_chars"),
        transform_proportion("n_capitals", "word_chars"),
        transform_proportion("n_non_letters", "word_chars"),
        transform_proportion("n_dup_lines", "n_lines"),
        transform_proportion("n_repeat_words", "n_words", variance_scale=WINDOW_WORDS),
    ]


def _compute_ridge_terms(points: DataFrame, n_features: int) -> DataFrame:
    """Compute ridge terms, a fraction of the sampling variance, to regularise variances a group cannot estimate.

    The fraction is the proportion of texts where the statistic is 0 (e.g. symbols in prose), and is larger if the group
    has few texts relative to the scatter matrix size. It vanishes for a statistic that varies within a large group.
    """
    n_texts = F.sum("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("weight") * value.cast("double")) / n_texts

    def compute_ridge(k: int) -> Column:
        fraction = greatest(
            weighted_mean(col("point")[k] == 0),
            least(n_features**2 / n_texts, lit(1.0)),
        )
        return weighted_mean(col("chance")[k]) * fraction + _GRID_STEP**2

    return points.groupBy("group").agg(
        array(*map(compute_ridge, range(n_features))).alias("ridge")
    )
