"""Tests for reading files and folders from disk. The corrupt files are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import settings, collect_sorted
from vocalog.plans import ingest
from vocalog.sources import arrow, datasets, files
from vocalog.sources.outputs import get_latest_run, new_run


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def corpus(tmp_path):
    folder = tmp_path / "my [corpus]"
    folder.mkdir()
    return folder


def test_reads_folder_of_shards(spark, corpus):
    write_parquet(corpus / "b+ü 100%.parquet", **{"n": [3], "si-sdr": [1.5]})
    write_parquet(corpus / "a.parquet", n=[1, 2])
    write_parquet(corpus / "nested" / "c.parquet", n=[4])
    (corpus / "notes.txt").write_text("not a shard")
    df = datasets.read_dataset(spark, str(corpus), "utt_id")
    assert [
        row[1:]
        for row in collect_sorted(
            df, "utt_id", "n", "si_sdr", "corpus", "split", "shard", "row_no"
        )
    ] == [
        (1, None, "my [corpus]", "train", "a.parquet", 0),
        (2, None, "my [corpus]", "train", "a.parquet", 1),
        (3, 1.5, "my [corpus]", "train", "b+ü 100%.parquet", 0),
    ]
    assert collect_sorted(
        datasets.read_dataset(spark, str(corpus / "a.parquet")), "n", "split"
    ) == [(1, "train"), (2, "train")]


@pytest.mark.parametrize("prefix", ["", "split="])
def test_reads_only_requested_splits(spark, corpus, prefix):
    for split in ("train", "train.clean", "dev"):
        write_parquet(corpus / f"{prefix}{split}" / "0.parquet", n=[1])
    df = datasets.read_dataset(spark, str(corpus), splits="train+dev")
    assert collect_sorted(df, "split", "shard") == [
        ("dev", "dev-0.parquet"),
        ("train", "train-0.parquet"),
    ]


def test_row_ids_are_unique_when_partitions_share_file_names(spark, output):
    with new_run(spark, output) as run:
        run.write(
            spark.range(0, 6, 1, 1).selectExpr("id", "id % 3 AS speaker_id"),
            by=["speaker_id"],
        )
    assert (
        len(
            set(
                collect_sorted(
                    datasets.read_dataset(spark, output, "clip_id"), "clip_id"
                )
            )
        )
        == 6
    )


def test_folder_without_parquet_files_raises_on_read_and_warns_on_count(
    spark, corpus, output, caplog
):
    (corpus / "a.csv").write_text("n")
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(spark, str(corpus))
    assert ingest.count_shard_rows(spark, str(corpus), output).isEmpty()
    assert "No Parquet file" in caplog.text


def test_unreadable_shards_are_reported_and_skipped(spark, corpus, output):
    write_parquet(corpus / "good [1].parquet", n=[1, 2, 3])
    (corpus / "junk.parquet").write_bytes(b"junk" * 9)
    (corpus / "empty.parquet").touch()
    (corpus / "other.parquet.bak").write_bytes(b"junk")
    assert collect_sorted(ingest.count_shard_rows(spark, str(corpus), output)) == [
        ("good [1].parquet", 3)
    ]
    df, unreadable_df = datasets.read_readable_shards(spark, str(corpus), "clip_id")
    assert collect_sorted(df, "n") == [(1,), (2,), (3,)]
    for report in (
        unreadable_df,
        get_latest_run(spark, output).report("unreadable_shards"),
    ):
        assert collect_sorted(report, "shard") == [
            ("empty.parquet",),
            ("junk.parquet",),
        ]


def test_line_numbers_are_consecutive_across_file_splits(spark, corpus):
    lines = [f"line {i} é" * (i % 4) for i in range(3000)]
    (corpus / "long.txt").write_text("\r\n".join(lines), encoding="utf-8")
    (corpus / "short.txt").write_text("only\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = collect_sorted(files.read_lines(spark, str(corpus)))
    assert [row[1:] for row in rows] == [*enumerate(lines, 1), (1, "only")]


@pytest.mark.parametrize("new_writer", [pa.ipc.new_file, pa.ipc.new_stream])
def test_arrow_to_parquet_conversion_preserves_data_and_order(
    spark, corpus, output, new_writer
):
    audio = [
        None,
        {"bytes": None, "path": None},
        {"bytes": b"", "path": ""},
        {"bytes": b"\0\1", "path": "é"},
    ]
    table = pa.table(
        {
            "n": pa.array(range(400, 0, -1), pa.int16()),
            "audio": audio * 100,
            "frames": pa.array(
                [[0.5, None], [], None, [1.0]] * 100, pa.list_(pa.float32())
            ),
            "at": [datetime(2025, 3, 1, tzinfo=UTC)] * 400,
        }
    )
    shards = {"one": table, "two ü": table[7:90]}
    for name, shard_table in shards.items():
        with new_writer(str(corpus / f"{name}.arrow"), table.schema) as writer:
            writer.write_table(shard_table, max_chunksize=30)
    (corpus / "state.json").write_text("{}")

    ingest.convert_to_parquet(spark, str(corpus), output, bytes_per_task=3000)
    for name, shard_table in shards.items():
        parts = sorted(
            Path(
                get_latest_run(spark, output).path, "data", f"shard={name}.parquet"
            ).glob("part-*")
        )
        assert pa.concat_tables(pq.ParquetFile(part).read() for part in parts).equals(
            shard_table
        )


def test_folder_without_arrow_files_raises_on_read(spark, corpus):
    with pytest.raises(FileNotFoundError):
        arrow.read_arrow_files(spark, str(corpus))
