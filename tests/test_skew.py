"""Tests for the skew-handling operators that distribute hot keys and large groups across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count_distinct,
    floor,
    repeat,
    spark_partition_id,
)

from tests.helpers import create_df, settings, collect_sorted
from vocalog.operators import (
    audio,
    frames,
    joins,
    layout,
    merging,
    quantiles,
    ranking,
    side_files,
)
from vocalog.queries import annotation, cleaning, recordings
from vocalog.sources.tables import read_tables


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_exchanges(df, data_type):
    """Return the shuffle and broadcast exchanges whose schema contains `data_type`."""

    def flatten_plan(node):
        children = node.children()
        return [
            node,
            *(
                descendant
                for i in range(children.size())
                for descendant in flatten_plan(children.apply(i))
            ),
        ]

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        nodes = flatten_plan(df.select("*")._jdf.queryExecution().executedPlan())
    return [
        node
        for node in nodes
        if "Exchange" in node.nodeName() and data_type in node.schema().catalogString()
    ]


def max_partition_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 500, 2).selectExpr(
        "CAST(id AS int) AS key", "CAST(id AS string) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, shuffle_joins, how):
    salted_df = joins.lookup_join(lopsided, lookup, ["key"], how, spread_by="id")
    assert collect_sorted(salted_df) == collect_sorted(
        lopsided.join(lookup, "key", how), *salted_df.columns
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, lopsided, lookup, shuffle_joins
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert max_partition_share(lopsided.join(lookup, "key", "left")) > 1 / 3
        assert (
            max_partition_share(
                joins.lookup_join(lopsided, lookup, ["key"], spread_by="id")
            )
            < 1 / 6
        )


def test_precomputed_counts_salt_hot_keys_without_scanning_input(
    spark, lopsided, lookup, shuffle_joins
):
    key_counts = lopsided.groupBy("key").agg(F.count("*").alias("n_rows"))
    failing_df = lopsided.filter(assert_true(col("id") < 0).isNull())
    assert (
        joins.salted_join(
            failing_df, lookup, ["key"], spread_by="id", counts=key_counts
        ).columns[-1]
        == "name"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        salted_df = joins.salted_join(
            lopsided, lookup, ["key"], spread_by="id", counts=key_counts
        )
        assert max_partition_share(salted_df) < 1 / 6
    assert collect_sorted(salted_df) == collect_sorted(
        lopsided.join(lookup, "key", "left"), *salted_df.columns
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_salts_every_key_when_many_keys_are_hot(spark, lookup, broadcast_bytes):
    df = spark.range(60_000).selectExpr("id", "id % 1500 AS key")
    with settings(
        spark,
        {
            joins.ROWS_PER_SALT_SETTING: 5,
            joins.BROADCAST_BYTES_SETTING: broadcast_bytes,
        },
    ):
        salted_df, _ = joins._salt_skewed_keys(df, lookup, ["key"], "id")
    assert (
        salted_df.groupBy("key")
        .agg(count_distinct(joins.SALT_COLUMN).alias("n"))
        .filter("n > 4")
        .count()
        == 1500
    )


def test_lookup_is_broadcast_only_if_actual_size_is_within_threshold(
    spark, lopsided, lookup, capsys
):
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: 100_000}):
        small_lookup_join = joins.lookup_join(lopsided, lookup, ["key"], spread_by="id")
        large_lookup_join = joins.lookup_join(
            lopsided,
            lookup.withColumn("name", repeat("name", 1000)),
            ["key"],
            spread_by="id",
        )
    assert "SortMergeJoin" not in get_query_plan(small_lookup_join, capsys)
    assert "SortMergeJoin" in get_query_plan(large_lookup_join, capsys)


def test_positions_are_consecutive_across_range_partitions(spark, lopsided):
    expected = lopsided.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id) - 1"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert collect_sorted(
            ranking.with_position(lopsided, ["key"], ["id"]), "id", "position"
        ) == collect_sorted(expected)


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_limit_per_group_returns_first_rows(lopsided, limit):
    ranked_df = lopsided.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id) - 1 AS n"
    )
    expected = ranked_df.filter(f"n < {limit}")
    assert collect_sorted(
        ranking.limit_per_group(lopsided, ["key"], ["id"], limit), "id", "position"
    ) == collect_sorted(expected)


def test_quantiles_are_exact_with_ties_tight_clusters_and_extreme_values(spark):
    rng = np.random.default_rng(3)
    columns = {
        "tied": rng.choice([-1.5, 0.0, 60.0], 3000),
        "tight": 1 + rng.random(3000) * 1e-9,
        "wild": rng.standard_cauchy(3000) ** 9,
        "single": np.r_[4.0, np.full(2999, np.nan)],
        "none": np.full(3000, np.nan),
    }
    schema = "utt_id long, " + ", ".join(f"{name} double" for name in columns)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        edges = collect_sorted(
            quantiles.compute_quantile_edges(
                create_df(spark, schema, zip(range(3000), *columns.values())),
                columns,
                7,
            )
        )
    for name, values in columns.items():
        expected = np.nanquantile(values, np.arange(8) / 7) if name != "none" else []
        assert [
            edge for measure, _, edge, _ in edges if measure == name
        ] == pytest.approx(expected, rel=1e-13)


def test_clip_with_many_segments_is_aggregated_without_collecting_all_segments(spark):
    segments = spark.range(20_000).selectExpr(
        "1L AS clip_id",
        "int(id) AS seg_no",
        "double(id div 2) AS seg_start",
        "id div 2 + 0.5D AS seg_end",
    )
    durations = create_df(spark, "clip_id long, duration double", [(1, 10.25)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert collect_sorted(frames.compute_speech_coverage(durations, segments)) == [
            (1, 20_000, 10_000, 5000, 10.25, 5)
        ]
    (speech,) = frames.aggregate_speech_segments(
        segments, lambda seconds: floor(seconds * 10), max_frames=13
    ).collect()
    track = create_df(
        spark,
        "clip_id long, snr array<float>, c50 array<float>",
        [(1, [1.0] * 29 + [9.0] * 31, None)],
    )
    assert collect_sorted(frames.compute_clip_measures(track, segments)) == [
        (1, 38 / 30, None, 10_000)
    ]
    assert speech.speech_duration == 10_000
    assert [tuple(interval) for interval in speech.stretches] == [(0, 5), (10, 13)]


def test_rebalances_only_when_shards_are_scattered_across_partitions(spark):
    df = spark.range(0, 80_000, 1, 2 * spark.sparkContext.defaultParallelism + 8)
    clustered_df = df.selectExpr("id div 100 AS shard")
    scattered_df = df.selectExpr("id % 800 AS shard")
    assert layout.rebalance_if_scattered(clustered_df, ["shard"]) is clustered_df
    assert layout.rebalance_if_scattered(scattered_df, ["shard"]) is not scattered_df


def test_audio_durations_avoids_audio_shuffle_and_python_udfs(
    spark, tables, shuffle_joins, capsys
):
    durations = recordings.audio_durations(spark, tables)
    assert find_exchanges(durations, "bigint") and not find_exchanges(
        durations, "binary"
    )
    assert "Python" not in get_query_plan(durations, capsys)


def test_audio_is_shuffled_once_when_lookup_is_too_large_to_broadcast(
    spark, tables, shuffle_joins, capsys
):
    clips, tracks, files, lines = read_tables(
        spark, tables, "clips", "clip_tracks", "audio_files", "text_lines"
    )
    roster = side_files.parse_roster(lines, side_files.PIPE_DELIMITED_ROSTER)
    transcripts = side_files.parse_transcripts(lines)
    # The broadcast threshold fits the list of hot keys but none of the lookup tables.
    with settings(
        spark, {joins.BROADCAST_BYTES_SETTING: 200, joins.ROWS_PER_SALT_SETTING: 15}
    ):
        joined_dfs = [
            merging.merge_metadata(
                clips, tracks, "clip_id", "sample_id", ["shard", "row_no"]
            ),
            merging.join_by_position(tracks, clips, "pesq", "clip_id"),
            side_files.with_gender(clips, roster),
            side_files.with_transcripts(files, transcripts),
        ]
    assert [len(find_exchanges(df, "binary")) for df in joined_dfs] == [1] * 4
    assert not any("Python" in get_query_plan(df, capsys) for df in joined_dfs)


def test_audio_files_are_prefiltered_when_possible_and_shuffled_once(spark, tables):
    clips, files = read_tables(spark, tables, "clips", "audio_files")
    _, fetched_df = audio.split_by_payload_source(clips, files)
    (shuffle,) = find_exchanges(fetched_df, "payload:binary")
    n_referenced = files.join(
        fetched_df, col("audio.path") == col("path"), "left_semi"
    ).count()
    assert shuffle.child().execute().count() == n_referenced < files.count()
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: -1}):
        _, unfiltered_df = audio.split_by_payload_source(clips, files)
    assert len(
        find_exchanges(unfiltered_df, "payload:binary")
    ) == 1 and not find_exchanges(unfiltered_df, "content:binary")
    assert collect_sorted(unfiltered_df, "clip_id", "payload") == collect_sorted(
        fetched_df, "clip_id", "payload"
    )


def test_phonemize_avoids_shuffle_with_typical_lexicon_size(spark, tables, capsys):
    plan = get_query_plan(annotation.phonemize_transcripts(spark, tables), capsys)
    assert "Exchange" not in plan
    assert "struct<utt_id:bigint,text:string,speech_duration:double>" in plan


def test_quality_filters_are_pushed_down_to_scan(spark, tables, capsys):
    assert "GreaterThanOrEqual(snr,50.0)" in get_query_plan(
        cleaning.filter_clean_recordings(spark, tables), capsys
    )
