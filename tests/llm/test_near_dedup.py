"""Test near-duplicate detection against all-pairs comparison, and signatures against sequential SuperMinHash."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import create_df, settings, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from vocalog.llm import components, near_dedup, queries, queries_sql, superminhash
from vocalog.llm.hashing import GOLDEN_RATIO_64, mix64


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def expected_rows(rows):
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, bool(words)))}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    clusters = reference_components(
        range(len(rows)),
        [(i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)],
    )
    for k, (doc_id, *_) in enumerate(rows):
        canonical_id = min(
            (rows[j][0] for j in clusters[k] if rows[j][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[k]), canonical_id, doc_id == canonical_id


def assert_all_links_found(spark, rows, **options):
    result_df = near_dedup.find_near_duplicates(
        documents(spark, rows), near_dedup.NearDuplicateConfig(**options)
    )
    assert Counter(collect_sorted(result_df.drop("row_key", "place"))) == Counter(
        expected_rows(rows)
    )


def edited(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def test_sample_documents_match_sql(spark, tables):
    assert_tables_equal(
        queries.near_copies(spark, tables), run_sql(tables, queries_sql.NEAR_DUPLICATES)
    )


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    words = generate_text(20, 300).split()
    threshold_rows = [
        (20, " ".join(words[:104])),
        (21, " ".join(words[:79])),
        (22, " ".join(words[26:104])),
    ]
    chain_rows = [
        (30 + k, " ".join(words[120 + 8 * k : 200 + 8 * k])) for k in range(10)
    ]
    short_rows = [
        (40, "ONE"),
        (41, "a b c"),
        (42, "A\nb  C"),
        (43, "c b a"),
        (44, "É"),
        (45, "é"),
    ]
    assert_all_links_found(
        spark, EDGE_CASE_ROWS + threshold_rows + chain_rows + short_rows
    )


def test_finds_all_matches_in_groups_spanning_multiple_blocks(spark, monkeypatch):
    """Variants too dissimilar to match the original form near-duplicate pairs that no anchor connects."""
    original = generate_text(1, 120)
    distant_variants = [edited(original, 5, seed) for seed in range(25)]
    texts = distant_variants + [
        edited(original, 1 + seed % 3, seed) for seed in range(100, 180)
    ]
    texts += [
        edited(variant, 2, 200 + seed) for seed, variant in enumerate(distant_variants)
    ]
    second_pass_calls = []
    second_pass = near_dedup._visits_between_components
    monkeypatch.setattr(
        near_dedup,
        "_visits_between_components",
        lambda *args: second_pass_calls.append(args) or second_pass(*args),
    )
    assert_all_links_found(spark, list(enumerate(texts)), block_bytes=20_000)
    assert second_pass_calls


def test_skewed_groups_are_spread_across_partitions_without_losing_matches(
    spark, shuffle_joins
):
    """The input has equal numbers of exact duplicates of one text, near duplicates of another, and null texts."""
    texts = (
        [generate_text(1)] * 200
        + [edited(generate_text(2, 120), 1, seed) for seed in range(200)]
        + [None] * 200
    )
    rows = list(enumerate(texts))
    result_df = near_dedup.find_near_duplicates(
        documents(spark, rows).repartition(8)
    ).drop("row_key", "place")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        rows_with_partition_id = collect_sorted(
            result_df.withColumn("task", spark_partition_id())
        )
    assert Counter(row[:-1] for row in rows_with_partition_id) == Counter(
        expected_rows(rows)
    )
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 150


def test_empty_input_returns_empty_output(spark):
    docs = documents(spark, EDGE_CASE_ROWS).limit(0)
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.isEmpty() and deduplicated_df.columns == docs.columns


def test_connected_components_of_path_and_star_graphs_spanning_multiple_tasks(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1300)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-600, -300)) for _ in range(250)]
    result_df = components.connected_components(
        create_df(spark, "a long, b long", edges), links_per_task=220
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted(result_df) == sorted(
        (node, min(component)) for node, component in expected.items()
    )


def reference_signature(elements, size):
    """Compute a SuperMinHash signature with a full slot permutation per element and no early stopping."""
    signature = [size << 32] * size
    for element in elements.tolist():
        permutation = list(range(size))
        seeds = np.array(
            [(element + GOLDEN_RATIO_64 * (rank + 1)) % 2**64 for rank in range(size)],
            np.uint64,
        )
        for rank, random_bits in enumerate(mix64(seeds).tolist()):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def test_early_stopping_and_batching_preserve_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 64)
    sets = [
        np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
        for n in (1, 0, 2, 30, 400, 0)
    ]
    assert superminhash.compute_signatures(sets, 40).tolist() == [
        reference_signature(elements, 40) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash_and_full_recall_at_threshold():
    unions = np.random.default_rng(4).integers(0, 2**64, (1500, 80), np.uint64)
    left, right = (
        superminhash.compute_signatures(list(subsets), 240)
        for subsets in (unions[:, :70], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / 240
    assert (
        (
            superminhash.compute_band_keys(left, 48)
            == superminhash.compute_band_keys(right, 48)
        )
        .any(axis=1)
        .all()
    )
