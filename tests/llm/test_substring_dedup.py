import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from vocalog.llm import queries, queries_sql
from vocalog.llm.substring_dedup import partition_by_prefix, remove_repeated_passages


def dedup_brute_force(rows, window):
    tokenized_docs = [
        (float("inf") if row[0] is None else row[0], row[0], split_words(row[1]))
        for row in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in tokenized_docs:
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    results = []
    for rank, doc_id, words in tokenized_docs:
        retained_words, duplicate_end = [], 0
        for start, word in enumerate(words):
            if (
                start + window <= len(words)
                and min_rank_by_ngram[" ".join(words[start : start + window])] < rank
            ):
                duplicate_end = start + window
            if start >= duplicate_end:
                retained_words.append(word)
        results.append(
            (doc_id, len(words), len(words) - len(retained_words), retained_words)
        )
    return sorted(results, key=repr)


def assert_matches_brute_force(spark, rows, window=50, **options):
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated_rows
    ]
    assert sorted(actual, key=repr) == dedup_brute_force(rows, window)


def test_sample_documents_match_sql(spark, tables):
    assert_tables_equal(
        queries.repeated_passages(spark, tables),
        run_sql(tables, queries_sql.REPEATED_PASSAGES),
    )


def test_removes_duplicate_passages_from_original_text(spark):
    rows = [
        (1, "a b c d"),
        (2, "p q r"),
        (3, " X\ta  b\nc d Y\n\nZ p q r"),
        (4, "a b X c d"),
        (5, "b c d p q r A b c"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_sorted(deduplicated_df, "doc_id", "text", "passages") == [
        (1, "a b c d", []),
        (2, "p q r", []),
        (3, " X\tY\n\nZ ", [(1, 5, 1), (7, 10, 2)]),
        (4, "a b X c d", []),
        (5, "A b c", [(0, 6, 1)]),
    ]


def test_default_minimum_passage_length_is_50_words(spark):
    source_words = split_words(generate_text(0, 400))
    rows = [(0, " ".join(source_words))]
    for k in range(1, 61):
        rows.append(
            (
                k,
                f"{generate_text(k, 30)} {' '.join(source_words[5 * k :][: 49 + k % 2])} {generate_text(100 + k, 30)}",
            )
        )
    deduplicated_df = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted(deduplicated_df, "doc_id", "n_removed") == [
        (k, 50 * (k % 2)) for k in range(61)
    ]


@pytest.mark.parametrize("window, group_bytes", [(1, 10**6), (11, 10**6), (10, 2000)])
def test_handles_overlapping_passages_with_two_word_vocabulary(
    spark, shuffle_joins, window, group_bytes
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(50)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (41, "a " * 90), (42, "a b " * 90)],
        window,
        group_bytes=group_bytes,
    )


def test_handles_edge_cases_and_very_long_texts(spark):
    words = split_words(generate_text(11, 70_000))
    rows = [
        (11, " ".join(words)),
        (12, " ".join(words[65_500:65_600])),
        (13, "no " * 3000),
        (14, "no " * 60),
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_ROWS,
            *rows,
            (15, generate_text(5)),
            (15, generate_text(5)),
            (-9, " ".join(words[-50:])),
        ],
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_extends_prefixes_until_groups_fit_target_size(spark):
    suffixes = [f"the end {k} x " for k in range(400)] + [
        f"w{k} a b c " for k in range(200)
    ]
    suffixes += [f"all the very same {k} " for k in range(100)]
    leaves_df = create_df(
        spark,
        "leaf int, lead_in string, suffix string",
        [(k, "", s) for k, s in enumerate(suffixes)],
    )
    grouped_df, oversized_df = partition_by_prefix(
        leaves_df, max_words=4, group_bytes=1000
    )
    group_sizes = [
        n_bytes
        for _, n_bytes in grouped_df.groupBy("group")
        .agg(F.sum(length("suffix")))
        .collect()
    ]
    assert sum(group_sizes) == sum(map(len, suffixes[:600])) and max(group_sizes) < 1500
    assert collect_sorted(oversized_df, "leaf") == [(k,) for k in range(600, 700)]
