"""Tests for source mixing: hand-computed targets and the properties of pivotal rounding."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from vocalog.llm import mixing, queries


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", weights.items())


def assert_targets_met(plan):
    for _, group in plan.groupby("source", dropna=False):
        rate = group["target"].iloc[0] / max(group["size"].sum(), 1)
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )
        assert (
            group.loc[group["size"] > 0, "copies"]
            .between(np.floor(rate), np.ceil(rate))
            .all()
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    """Of 1500 words, the first and last sources are capped at 20 and 680; the others split the remaining 800 2:1."""
    sizes = {"B": 10, "a": 350, "é": 300, "😀": 0, None: 340}
    docs = documents(
        spark,
        [(k, "w " * n, "en", source) for k, (source, n) in enumerate(sizes.items())],
    )
    weights = mixing.assign_cyclic_weights(docs, [5, 2, 1])
    assert dict(collect_sorted(weights)) == {"B": 5, "a": 2, "é": 1, "😀": 5, None: 2}
    adjusted_weights = create_weights_df(
        spark, {"B": 5, "a": 2, "é": 1, "😀": 5, None: 3}
    )
    targets = dict(
        collect_sorted(mixing.plan_mix(docs, adjusted_weights), "source", "target")
    )
    assert targets == pytest.approx(
        {"B": 20, "a": 1600 / 3, "é": 800 / 3, "😀": 0, None: 680}
    )


def test_deep_tree_meets_targets_without_size_bias_regardless_of_partitioning(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [(k, "w " * rng.choice([1, 30]), "en", "ab"[k % 3 == 0]) for k in range(4000)],
    )
    weights = create_weights_df(spark, {"a": 1, "b": 2})
    plan, repartitioned_plan = (
        mixing.plan_mix(df, weights, budget=0.6, fan_in=14)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        for df in (docs, docs.repartition(5, "n_chars"))
    )
    assert plan.equals(repartitioned_plan)
    assert_targets_met(plan)
    for _, group in plan.groupby(["source", "size"]):
        assert group["copies"].mean() == pytest.approx(
            (group["target"] / group["source_size"]).mean(), abs=0.05
        )


def test_edge_case_rows_are_repeated_as_planned(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    weights = create_weights_df(spark, {"web": 1, None: 1, "Ä": None, "absent": 9})
    plan = collect_sorted(
        mixing.plan_mix(docs, weights, budget=9), "doc_id", "size", "copies"
    )
    doc_sizes = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    assert Counter(plan) == Counter(
        (k, size, 2 * (size > 0 and source in ("web", None)))
        for k, size, source in doc_sizes
    )
    mixed = mixing.mix(docs, weights, budget=9)
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted(mixed, "doc_id") == [
        (doc_id,) for doc_id, _, copies in plan for _ in range(copies)
    ]


def test_meets_targets_on_sample_documents(spark, tables):
    plan = queries.source_mix(spark, tables).toPandas()
    assert_targets_met(plan)
    assert plan.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )


def test_block_tree_matches_pairwise_pivotal_rounding(spark):
    sizes = dict(enumerate(random.Random(0).choices(range(1, 200), k=60)))
    df = create_df(
        spark,
        "row_key long, source string, size long",
        [(k, "web", size) for k, size in sizes.items()],
    )
    mass = {k: size / 4 for k, size in sizes.items()}
    for block_size, n_blocks in [(4, 15), (16, 4), (64, 1)]:
        hashes = (
            xxhash64("row_key", lit(0), lit(block_size), lit(salt))
            for salt in (1, 0, 2)
        )
        pivots = {}
        for _, block_hash, draw, key in collect_sorted(df, *hashes, "row_key"):
            if (
                not 0 < mass[key] < sizes[key]
                or (pivot := pivots.setdefault(block_hash % n_blocks, key)) == key
            ):
                continue
            up = min(sizes[pivot] - mass[pivot], mass[key])
            down = min(mass[pivot], sizes[key] - mass[key])
            delta = up if (draw / 2**64 + 0.5) * (up + down) < down else -down
            mass[pivot], mass[key] = mass[pivot] + delta, mass[key] - delta
            pivots[block_hash % n_blocks] = (
                pivot if 0 < mass[pivot] < sizes[pivot] else key
            )
    allocation = mixing.allocate_copies(
        df, create_weights_df(spark, {"web": 1.0}), budget=1.25, fan_in=4
    )
    assert collect_sorted(allocation, "row_key", "copies") == [
        (k, 1 + (2 * mass[k] > size)) for k, size in sizes.items()
    ]
