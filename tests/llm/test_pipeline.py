"""Test the pipeline end to end on a synthetic corpus with a case for each stage."""

from collections import Counter

import corpus_pipeline
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from vocalog.session import stage


def test_each_stage_removes_only_expected_rows(spark):
    clean_rows = [(k, generate_text(k), "en", "web") for k in range(100, 130)]
    uppercase = generate_text(200).upper()
    double_spaced = generate_text(101).replace(" ", "  ")
    near_duplicate = generate_text(102) + " x"
    docs = input_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *clean_rows,
            (200, uppercase),
            (201, double_spaced),
            (202, near_duplicate),
        ],
    )
    ids_by_stage = [Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))]
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, "unused"))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))
        )
    assert ids_by_stage[0] - ids_by_stage[1] == Counter([1, 2, 3, 4, -8, 10, 200])
    assert ids_by_stage[1] - ids_by_stage[2] == Counter([5, None, 201])
    assert ids_by_stage[2] - ids_by_stage[3] == Counter([202])
    assert (
        ids_by_stage[4] != ids_by_stage[3]
        and ids_by_stage[4] <= ids_by_stage[3] + ids_by_stage[3]
    )
    assert ids_by_stage[5] == ids_by_stage[4]


def test_empty_input_returns_empty_output(spark, output):
    documents(spark, []).write.parquet(f"{output}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, output)
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and encoded_df.isEmpty()
    )
