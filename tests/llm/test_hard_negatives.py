import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import create_df, collect_sorted
from vocalog.llm.hard_negatives import mine_hard_negatives
from vocalog.llm.sorted_lists import SortedListIndex

SCHEMA = "vec_id long, embedding array<double>, label string"
CONFLICTING_COLUMNS = "id vector pool row score rank windows is_anchor unlike".split()
ANCHOR_CONDITION = "vec_id % 5 = 0"


def run_mining(spark, rows, **options):
    df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    return collect_sorted(mine_hard_negatives(df, expr(ANCHOR_CONDITION), **options))


def mine_brute_force(rows, n_positives=5, n_negatives=3, percent=(50, 95), scale=256):
    points = {
        vec_id: (label, [math.floor(scale * x) for x in vector])
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor, (label, vector) in points.items():
        if anchor % 5:
            continue
        scores = {
            other: sum(a * b for a, b in zip(vector, points[other][1]))
            for other in points
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if points[other][0] == label][
            :n_positives
        ]:
            low, high = (pct * scores[positive] for pct in percent)
            negatives = [
                other
                for other in ranked
                if points[other][0] != label and low <= 100 * scores[other] <= high
            ]
            triplets += [
                (anchor, positive, k, n, scores[positive], scores[n])
                for k, n in enumerate(negatives[:n_negatives], 1)
            ]
    return sorted(triplets)


def make_random_embeddings(n_rows, dim, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.choice(["hot", "hot", "a", "b", "c"], n_rows)
    return [(k, rng.normal(size=dim).tolist(), str(labels[k])) for k in range(n_rows)]


def test_matches_brute_force_with_many_small_blocks(spark, shuffle_joins):
    rows = make_random_embeddings(400, 8)
    expected = mine_brute_force(rows)
    assert len(expected) > 1000
    assert run_mining(spark, rows, block_rows=37, block_anchors=11) == expected


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    rows = [
        (k, [1.0, 1.0, 0.0] if k % 3 == 0 else vector, label)
        for k, vector, label in make_random_embeddings(300, 3, seed=1)
    ]
    options = {"n_positives": 2, "n_negatives": 4, "percent": (0, 100), "scale": 1}
    assert run_mining(spark, rows, block_rows=64, **options) == mine_brute_force(
        rows, **options
    )


def test_handles_edge_cases_and_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        *make_random_embeddings(40, 4),
        (45, [0.0] * 4, "a"),
        (50, [], "a"),
        (51, [], "b"),
        (55, [2.0], "b"),
        (60, [1.0] * 4, "alone"),
        (65, [3e6, -3e6, 1.0, 1.0], "a"),
        (-5, [0.5] * 6, "hot"),
    ]
    invalid_rows = [
        (70, None, "a"),
        (75, [1.0] * 4, None),
        (None, [1.0] * 4, "a"),
        *(
            (80 + 5 * k, [1.0, x, 1.0, 1.0], "a")
            for k, x in enumerate([None, math.nan, math.inf, -math.inf, 1e30])
        ),
    ]
    assert run_mining(
        spark, valid_rows + invalid_rows + valid_rows[:10]
    ) == mine_brute_force(valid_rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "b")], [(0, [1.0], "a"), (1, [1.0], "a")]]
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert run_mining(spark, rows) == []


def test_threshold_stops_search_before_most_rows_are_scored():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    anchor = np.array([700, -200, 0])
    scores = vectors @ anchor
    upper_bounds = np.array([scores.max(), scores.max() * 95 // 100])
    result = SortedListIndex(vectors, 900).best(
        anchor, upper_bounds // 2, upper_bounds, 3, np.zeros(len(vectors), bool)
    )
    ranked = np.argsort(-scores, kind="stable")
    assert result.rows.tolist() == [
        row for bound in upper_bounds for row in ranked[scores[ranked] <= bound][:3]
    ]
    assert result.n_scored < len(vectors) / 4


def test_search_continues_when_threshold_equals_kth_score():
    index = SortedListIndex(np.ones((500, 2), np.int64), 2)
    for sign in (1, -1):
        result = index.best(
            np.array([sign, sign]),
            np.array([-9]),
            np.array([9]),
            2,
            np.arange(500) == 0,
        )
        assert result.rows.tolist() == [1, 2]
