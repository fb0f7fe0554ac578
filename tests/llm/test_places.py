"""Test that filtering and replication by row position affect the correct rows without shuffling document text."""

import pytest
from pyspark.sql.functions import col, explode, lit, rand

from tests.helpers import settings, collect_sorted
from tests.llm.corpora import documents, generate_text
from vocalog.llm import exact_dedup, mixing, near_dedup, places, quality
from vocalog.operators.joins import BROADCAST_BYTES_SETTING
from vocalog.session import stage


def taken(df, copy_count, max_copies=1):
    df = places.ensure_row_positions(df)
    copy_counts_df = df.select(places.row_position(df), copy_count.alias("copies"))
    return places.replicate_rows(df, copy_counts_df, "copies", max_copies)


@pytest.mark.parametrize("broadcast", [True, False])
def test_replicates_rows_across_block_and_file_boundaries(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("shuffle_joins")
    n_rows = 2 * places.BLOCK_ROWS + 20
    result_df = taken(spark.range(n_rows, numPartitions=2), col("id") % 6, max_copies=5)
    assert sorted(result_df.toArrow()["id"].to_pylist()) == [
        k for k in range(n_rows) for _ in range(k % 6)
    ]
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


def test_broadcast_size_scales_with_row_count_for_small_files(spark):
    n_files = 40
    with settings(spark, {BROADCAST_BYTES_SETTING: 100 * n_files}):
        result_df = taken(
            spark.range(100 * n_files, numPartitions=n_files),
            col("id") % 100 <= col("id") / 100,
        )
    assert collect_sorted(result_df) == [
        (k,) for k in range(100 * n_files) if k % 100 <= k / 100
    ]
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_only_simple_scans_skip_materialization(spark, output):
    scan_df = stage(spark.range(10))
    filtered_df = scan_df.filter("id > 2").withColumn("twice", 2 * col("id"))
    assert (
        places.ensure_row_positions(scan_df) is scan_df
        and places.ensure_row_positions(filtered_df) is filtered_df
    )
    scan_df.write.json(output)
    for df in (
        scan_df.distinct(),
        scan_df.limit(3),
        scan_df.union(scan_df),
        scan_df.filter(rand() < 2),
        spark.read.json(output),
    ):
        assert places.ensure_row_positions(df) is not df


def test_exploded_rows_are_filtered_independently(spark):
    exploded_df = stage(spark.range(2)).withColumn("part", explode(lit([0, 1, 2])))
    assert collect_sorted(taken(exploded_df, col("part") == col("id"))) == [
        (0, 0),
        (1, 1),
    ]


def test_preserves_conflicting_and_duplicate_column_names(spark):
    names = [
        "place",
        "block",
        "position",
        "mark",
        "row",
        "bit_0",
        "_metadata",
        "a.b",
        "same",
        "same",
    ]
    df = spark.range(3).select(
        "id", *(lit(k).alias(name) for k, name in enumerate(names))
    )
    result_df = taken(df, col("id") == 1)
    assert result_df.columns == df.columns and result_df.collect() == [
        (1, *range(len(names)))
    ]


@pytest.mark.parametrize(
    "select",
    [
        quality.drop_low_quality,
        exact_dedup.drop_exact_duplicates,
        near_dedup.drop_near_duplicates,
        lambda docs: mixing.mix(docs, mixing.assign_cyclic_weights(docs, [1])),
    ],
)
def test_applying_row_selection_avoids_shuffle(spark, select):
    result_df = select(
        stage(documents(spark, [(k, generate_text(k % 3)) for k in range(4)]))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
