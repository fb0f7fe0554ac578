"""Queries that run each operator with its default settings on a full table from a tables directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from vocalog.llm.documents import words
from vocalog.llm.encoding import encode
from vocalog.llm.exact_dedup import find_exact_duplicates
from vocalog.llm.language import fit_language_models, identify_languages
from vocalog.llm.licences import scan_licences
from vocalog.llm.main_text import extract_main_text, fit_extractor
from vocalog.llm.mixing import assign_cyclic_weights, plan_mix
from vocalog.llm.near_dedup import find_near_duplicates
from vocalog.llm.page_examples import generate_synthetic_pages
from vocalog.llm.pieces import read_model
from vocalog.llm.pii import detect_pii, fit_span_model
from vocalog.llm.pii_examples import generate_synthetic_examples
from vocalog.llm.pii_patterns import PATTERN_KINDS
from vocalog.llm.quality import evaluate_quality
from vocalog.llm.substring_dedup import remove_repeated_passages
from vocalog.llm.token_counts import count_tokens
from vocalog.session import stage
from vocalog.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result, and outlier result within its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality(read_table(spark, tables_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents")).drop(
        "row_key", "place"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on synthetic layouts of the pages' own words."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(
        pages, fit_extractor(stage(generate_synthetic_pages(pages)))
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the regex matches."""
    docs = read_table(spark, tables_dir, "documents")
    detections = detect_pii(
        docs, fit_span_model(stage(generate_synthetic_examples(docs)))
    )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def declared_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical document of its connected component, at 75% shingle similarity."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents")).drop(
        "row_key", "place"
    )


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = encode(
        read_table(spark, tables_dir, "documents"),
        read_model(TOKENIZER_FILE),
        packed=True,
        with_decoded=True,
    )
    digests = (
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's tokens, using the tokenizer's pieces and scores as a unigram vocabulary."""
    return count_tokens(
        read_table(spark, tables_dir, "documents"), read_model(TOKENIZER_FILE)
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged `held_out`, are excluded from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    docs = read_table(spark, tables_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    digest = sha2(array_join(words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
