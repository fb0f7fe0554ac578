"""Tests for updating individual shards in a folder."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, struct

from tests.helpers import (
    get_file_mtimes,
    create_df,
    settings,
    task_counts,
    collect_sorted,
    with_read_counter,
)
from vocalog.plans import annotate, update
from vocalog.sources.datasets import read_dataset
from vocalog.sources.outputs import ConcurrentUpdateError, get_latest_run
from vocalog.sources.shards import POSITION_COLUMN, ShardFolder

SHARDS = {
    "large é+[1]%.parquet": pa.table(
        {"speaker_id": ["007", "8", None] * 300, "n": pa.array(range(900), pa.int16())}
    ),
    "emptied.parquet": pa.table({"speaker_id": [7, 7], "shard": ["its", "own"]}),
    "untouched.parquet": pa.table({"speaker_id": ["8", "x"], "pesq": [1.5, 2.5]}),
    "speakerless.parquet": pa.table({"pesq": [3.5]}),
}


@pytest.fixture
def folder(output):
    Path(output).mkdir()
    for name, table in SHARDS.items():
        pq.write_table(table, Path(output, name), row_group_size=100)
    return output


def read_stored_shards(spark, folder):
    """Read each shard's current files in order with PyArrow and return one table per shard."""
    parts = {}
    for shard, path in collect_sorted(
        ShardFolder.open(spark, folder).files, "shard", "path"
    ):
        parts.setdefault(shard, []).append(pq.ParquetFile(Path(folder, path)).read())
    return {shard: pa.concat_tables(tables) for shard, tables in parts.items()}


def test_withdraw_speakers_rewrites_only_affected_shards_and_preserves_schema_and_order(
    spark, folder, shuffle_joins
):
    mtimes_before = get_file_mtimes(folder)
    large_shard = "large é+[1]%.parquet"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        shards = update.withdraw_speakers(spark, folder, [7])
    assert collect_sorted(shards) == [
        ("emptied.parquet", 2, 0, 2, ["speaker_id", "shard"]),
        (large_shard, 2, 600, 300, ["speaker_id", "n"]),
        ("speakerless.parquet", 1, 1, 0, ["pesq"]),
        ("untouched.parquet", 1, 2, 0, ["speaker_id", "pesq"]),
    ]
    remaining_indices = [i for i in range(900) if i % 3]
    expected = SHARDS | {
        large_shard: SHARDS[large_shard].take(remaining_indices),
        "emptied.parquet": SHARDS["emptied.parquet"][:0],
    }
    assert read_stored_shards(spark, folder) == expected
    assert mtimes_before.items() < get_file_mtimes(folder).items() and not list(
        Path(folder).glob("run-*/**/*untouched*")
    )
    superseded = get_latest_run(spark, folder).report("superseded")
    assert collect_sorted(superseded, "path", "version") == [
        ("emptied.parquet", 1),
        (large_shard, 1),
    ]
    assert collect_sorted(
        read_dataset(spark, folder).dropna(subset="n"), "row_no", "n"
    ) == list(enumerate(remaining_indices))

    assert (
        collect_sorted(
            update.withdraw_speakers(spark, folder, [7]), "version", "n_removed"
        )
        == [(1, 0)] * 2 + [(2, 0)] * 2
    )
    assert not get_latest_run(spark, folder).has("shards")


def test_set_values_skips_unchanged_shards_and_overwriting_a_shard_resets_it(
    spark, folder
):
    update.set_values(spark, folder, {"pesq": lit(3.5)}, col("pesq") > 2)
    update.set_values(
        spark, folder, {"pesq": lit("bad"), "seen": lit(True)}, col("pesq") < 2
    )
    assert collect_sorted(ShardFolder.open(spark, folder).versions(), "version") == [
        (1,),
        (1,),
        (1,),
        (3,),
    ]
    updated_table = pa.table(
        {"speaker_id": ["8", "x"], "pesq": ["bad", "3.5"], "seen": [True, None]}
    )
    assert read_stored_shards(spark, folder) == SHARDS | {
        "untouched.parquet": updated_table
    }

    pq.write_table(pa.table({"pesq": [9.0]}), Path(folder, "untouched.parquet"))
    assert collect_sorted(
        read_dataset(spark, folder).dropna(subset="pesq"), "pesq"
    ) == [(3.5,), (9.0,)]


def test_failed_update_preserves_previous_state(spark, folder):
    def failing_rewrite(df):
        return (
            df.withColumn("n", raise_error(lit("stopped")).cast("int"))
            if "n" in df.columns
            else df
        )

    shards = ShardFolder.open(spark, folder)
    with pytest.raises(
        PySparkException, match="stopped"
    ), shards.state.next_run() as run:
        shards.replace(run, shards.files, failing_rewrite)
    assert read_stored_shards(spark, folder) == SHARDS


def assign_pesq_scores(shards, pesq):
    scored_df = shards.read().filter("pesq IS NOT NULL")
    update.update_shard_values(
        shards,
        scored_df.withColumn(update.VALUES_COLUMN, struct(lit(pesq).alias("pesq"))),
    )


def test_update_preserves_concurrently_added_shard_and_stale_update_fails(
    spark, folder
):
    first_snapshot = ShardFolder.open(spark, folder)
    second_snapshot = ShardFolder.open(spark, folder)
    pq.write_table(pa.table({"pesq": [9.0]}), Path(folder, "late.parquet"))
    assign_pesq_scores(first_snapshot, 3.5)
    with pytest.raises(ConcurrentUpdateError, match="Another job"):
        assign_pesq_scores(second_snapshot, 3.5)
    assert get_latest_run(spark, folder).name == "run-000001"
    assert collect_sorted(
        read_dataset(spark, folder).dropna(subset="pesq"), "pesq"
    ) == [(3.5,)] * 3 + [(9.0,)]


def test_update_fails_on_unreadable_shard(spark, folder):
    Path(folder, "junk.parquet").write_bytes(b"junk")
    with pytest.raises(OSError, match="junk.parquet"):
        update.withdraw_speakers(spark, folder)


def test_rewrite_requires_no_metadata_column_except_position(spark, folder):
    shards = ShardFolder.open(spark, folder)
    with shards.state.next_run() as run:
        shards.replace(
            run,
            shards.files.filter("n_rows = 900"),
            lambda df: df.select("speaker_id", "n", POSITION_COLUMN),
        )
    assert read_stored_shards(spark, folder) == SHARDS


def test_large_update_reads_rows_once_and_splits_skewed_shard(spark, folder):
    skewed_table = pa.table({"pesq": [float(i) for i in range(9000)]})
    pq.write_table(skewed_table, Path(folder, "hot.parquet"))
    shards = ShardFolder.open(spark, folder)
    counters = []

    def counting_rewrite(df):
        df, n_reads = with_read_counter(df, "pesq")
        counters.append(n_reads)
        return df

    with shards.state.next_run() as run:
        updated = shards.replace(
            run, shards.files.filter("columns = array('pesq')"), counting_rewrite
        )
    assert [n_reads.value for n_reads in counters] == [9001]
    assert read_stored_shards(spark, folder) == SHARDS | {"hot.parquet": skewed_table}
    assert updated.files.filter("shard = 'hot.parquet'").count() == 8


def utterances(texts, file_names, **extra_columns):
    return pa.table(
        {
            "text": pa.array(texts, pa.string()),
            "file_name": pa.array(file_names, pa.string()),
            **extra_columns,
        }
    )


def relabel(spark, folder, **options):
    """Relabel word rates and return the resulting DataFrame and the skipped shards."""
    listing = create_df(
        spark, "path string, seconds double", [("audio_outputs/a.wav", 2.0)] * 2
    )
    relabelled_df = annotate.relabel_word_rate(spark, str(folder), listing, **options)
    return relabelled_df, collect_sorted(
        get_latest_run(spark, str(folder)).report("skipped_shards")
    )


def test_relabel_does_not_scan_skipped_shards(spark, tmp_path):
    shard_names = sorted(
        f"{i}.parquet" for i in range(40 + 4 * spark.sparkContext.defaultParallelism)
    )
    for name in shard_names:
        pq.write_table(utterances(["one two"], [None]), tmp_path / name)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}), task_counts(
        spark
    ) as tasks_per_stage:
        relabelled_df, skipped = relabel(spark, tmp_path)
    assert relabelled_df.isEmpty() and skipped == [
        (name, "file_name") for name in shard_names
    ]
    assert max(tasks_per_stage) < len(shard_names)


@pytest.mark.parametrize("statistics", [True, False])
def test_relabel_preserves_null_and_duplicate_rows_with_or_without_statistics(
    spark, tmp_path, statistics
):
    shards = {
        "gaps": utterances(
            [None, "one", "one", "", "two"],
            ["a.wav"] * 4 + [None],
            utt_id=[None, 1, 1, 2, 3],
        ),
        "mute": utterances([None], ["a.wav"], utt_id=["x"]),
        "bare": pa.table({"utt_id": [4]}),
        "rowless": utterances([], []),
    }
    for name, table in shards.items():
        pq.write_table(
            table,
            tmp_path / f"{name}.parquet",
            row_group_size=1,
            write_statistics=statistics,
        )
    relabelled_df, skipped = relabel(spark, tmp_path, keep=("utt_id",))
    assert skipped == [("bare.parquet", "file_name,text"), ("mute.parquet", "text")]
    assert collect_sorted(relabelled_df, "utt_id", "computed_rate") == [
        (None, 0),
        ("1", 0.5),
        ("1", 0.5),
        ("2", 0),
        ("3", 0),
    ]
    assert read_stored_shards(spark, str(tmp_path))["gaps.parquet"][
        "computed_rate"
    ].to_pylist() == [0, 0.5, 0.5, 0, 0]


def test_relabel_uses_shard_column_when_present(spark, tmp_path):
    pq.write_table(
        utterances(["one", None], ["a.wav"] * 2, shard=["spoken", "mute"]),
        tmp_path / "both.parquet",
    )
    relabelled_df, skipped = relabel(spark, tmp_path)
    assert (collect_sorted(relabelled_df, "shard", "computed_rate"), skipped) == (
        [("spoken", 0.5)],
        [("mute", "text")],
    )
