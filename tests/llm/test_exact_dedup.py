"""Tests for exact deduplication and the structure of its hash index."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from vocalog.llm import exact_dedup, queries, queries_sql

WHITESPACE_ROWS = [
    (20, "a b"),
    (21, "a \t\n b"),
    (22, "a\nb"),
    (23, " a b"),
    (24, "a b "),
    (25, "A b"),
    (26, "a b"),
]


def expected_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        min_id = min((id_ for id_ in ids if id_ is not None), default=None)
        yield from (
            (
                id_,
                min_id,
                len(ids),
                id_ == min_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for id_ in ids
        )


def test_matches_duckdb_on_sample_documents(spark, tables):
    assert_tables_equal(
        queries.exact_copies(spark, tables),
        run_sql(tables, queries_sql.EXACT_DUPLICATES),
    )


@pytest.mark.parametrize(
    "bucket_bytes", [2**22, 5000], ids=["one page", "overflow pages"]
)
def test_hash_collisions_do_not_merge_distinct_texts(spark, bucket_bytes):
    rows = EDGE_CASE_ROWS + WHITESPACE_ROWS
    actual = exact_dedup.find_exact_duplicates(
        documents(spark, rows), None, bucket_bytes, lambda text: length(text) * 0
    )
    assert Counter(collect_sorted(actual.drop("row_key", "place"))) == Counter(
        expected_rows(rows)
    )


def test_splits_overfull_buckets_and_spreads_hot_key_across_pages(spark, output):
    rows = [(k, generate_text(k if k % 3 else 0, 10)) for k in range(900)]
    actual = exact_dedup.find_exact_duplicates(
        documents(spark, rows), output, bucket_bytes=4000
    )
    assert Counter(collect_sorted(actual.drop("row_key", "place"))) == Counter(
        expected_rows(rows)
    )

    slots = collect_sorted(
        spark.read.parquet(f"{output}/directory"), "slot", "bucket", "local_depth"
    )
    assert [slot for slot, _, _ in slots] == list(
        range(2 ** max(depth for _, _, depth in slots))
    )
    assert len({depth for _, _, depth in slots}) > 1
    assert all(
        n == len(slots) >> depth
        for (_, depth), n in Counter(slot[1:] for slot in slots).items()
    )
    page_counts = spark.read.parquet(f"{output}/entries").groupBy("key", "page").count()
    assert max(collect_sorted(page_counts, "count")) < (60,)


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated, "doc_id")] == [
        None,
        -8,
        0,
        1,
        3,
        4,
        5,
        6,
        6,
        9,
        10,
    ]
