"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the SparkSession, the previous stage's output, and the tables directory. Nulls and edge cases are
handled as documented in `vocalog.llm`, extra columns pass through to the last stage, and empty input yields empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from vocalog.llm.encoding import encode
from vocalog.llm.exact_dedup import drop_exact_duplicates
from vocalog.llm.mixing import assign_cyclic_weights, mix
from vocalog.llm.near_dedup import drop_near_duplicates
from vocalog.llm.pieces import read_model
from vocalog.llm.quality import drop_low_quality
from vocalog.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE
from vocalog.session import stage, get_or_create_session
from vocalog.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Repeated documents keep their id."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each sampled row, returning `doc_id`, `n_tokens`, `ids` and the SHA-256 hash of the decoded text."""
    encoded_df = encode(docs, read_model(TOKENIZER_FILE), with_decoded=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
