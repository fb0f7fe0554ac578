"""Tests for writing and listing tables with many partition directories."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    contains,
    format_string,
    isnotnull,
    lit,
    reverse,
    spark_partition_id,
)

from tests.helpers import (
    create_df,
    settings,
    task_counts,
    collect_sorted,
    with_read_counter,
)
from vocalog.operators.generation import GenerationConfig
from vocalog.operators.joins import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from vocalog.operators.layout import sort_for_write
from vocalog.operators.prompts import PromptSettings
from vocalog.operators.shard_names import with_file_speaker
from vocalog.plans import annotate, ingest, recipes, update
from vocalog.session import PORTABLE_TIMESTAMPS_CONF
from vocalog.sources.datasets import read_dataset
from vocalog.sources.outputs import Run, get_latest_run
from vocalog.sources.tables import read_settings
from vocalog.vocabulary import RATE_CLASSES


def test_partitioned_write_matches_spark_without_sidecar_files(spark, tmp_path):
    shard_names = [
        "a.parquet",
        "a b+c",
        "x/y=z%20",
        "ü\n\"#'*:?\\{}[]^",
        "..",
        "",
        None,
    ]
    values = 0.5, True, date(2025, 3, 1), datetime(2025, 3, 1, 6, 7, 8, 9, UTC)
    schema = "shard string, split string, n int, snr double, kept boolean, day date, at timestamp"
    df = create_df(
        spark,
        schema,
        [(name, split, 1, *values) for name in shard_names for split in ("dev", None)],
    ).coalesce(1)
    run = Run(spark, str(tmp_path))
    actual_dir = tmp_path / "data"
    expected_dir = tmp_path / "plain"
    run.write(df, by=["shard", "split"])
    with settings(spark, PORTABLE_TIMESTAMPS_CONF):
        df.write.partitionBy("shard", "split").parquet(str(expected_dir))

    def read_partitions(root):
        return {
            file.parent.relative_to(root): pq.ParquetFile(file).read()
            for file in root.rglob("part-*")
        }

    assert (
        read_partitions(actual_dir) == read_partitions(expected_dir)
        and len(read_partitions(actual_dir)) == 12
    )
    assert collect_sorted(run.read()) == collect_sorted(
        df.fillna("", ["shard", "split"])
    )
    assert len(list(actual_dir.glob("*/*/*"))) == 12


def test_shard_row_order_is_preserved_across_batches_and_tasks(spark, tmp_path):
    df = spark.range(500).select(
        format_string("s%d", col("id") % 2).alias("shard"), (-col("id")).alias("no")
    )
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_batch_conf):
        Run(spark, str(tmp_path)).write(sort_for_write(df, "shard", "no"), by=["shard"])
    files = sorted(tmp_path.glob("data/shard=s0/*"))
    assert len(files) > 1
    assert [
        row_no
        for file in files
        for row_no in pq.ParquetFile(file).read()["no"].to_pylist()
    ] == list(range(-498, 1, 2))


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, -1])
def test_shards_of_known_size_are_partitioned_evenly_in_one_pass(
    spark, broadcast_bytes
):
    shard_sizes = create_df(
        spark,
        "shard string, n_rows long",
        [("a", 500), ("b", 0), ("hot", 7000), ("z", 500)],
    )
    df = shard_sizes.filter("n_rows > 0").selectExpr(
        "shard", "explode(sequence(n_rows - 1, 0)) AS no", "1 AS n"
    )
    df, n_reads = with_read_counter(df, "n")
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        rows = (
            sort_for_write(df, "shard", "no", shard_sizes)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert n_reads.value == 8000 and rows == sorted(rows)
    assert [row.task for row in rows] == [i // 1000 for i in range(8000)]


def test_failed_write_commits_no_files(spark, tmp_path):
    df = spark.range(0, 40, 1, 20).selectExpr(
        "string(id) AS shard", "if(id < 39, id, raise_error('broken')) AS n"
    )
    with pytest.raises(PySparkException, match="broken"):
        Run(spark, str(tmp_path)).write(df, by=["shard"])
    assert not list(tmp_path.rglob("*.parquet"))


def test_shard_conversion_avoids_one_task_per_file(spark, tmp_path, output):
    n_files = 40 + 4 * spark.sparkContext.defaultParallelism
    folder = tmp_path / "delivery"
    folder.mkdir()
    for i in range(n_files):
        Path(folder, f"{i}.json").write_text(f'{{"n": {i}}}\n')
    with task_counts(spark) as tasks_per_stage:
        converted_df = ingest.convert_mixed_shards(spark, str(folder), output)
    assert max(tasks_per_stage) < n_files
    assert collect_sorted(converted_df, "n", "shard") == [
        (i, f"{i}.parquet") for i in range(n_files)
    ]


def test_relabel_scans_each_shard_once(spark, output):
    n_shards = 41 + 4 * spark.sparkContext.defaultParallelism
    rows = [
        (i, f"{i}.parquet", 0, "one two three", "a.wav", 1.5, "very slowly")
        for i in range(n_shards)
    ]
    schema = "utt_id long, shard string, row_no int, text string, file_name string"
    update.store_by_shard(
        create_df(spark, f"{schema}, computed_rate double, speaking_rate string", rows),
        output,
    )
    listing = create_df(
        spark, "path string, seconds double", [("audio_outputs/a.wav", 2.0)]
    )
    two_files_per_task = {"spark.sql.files.maxPartitionBytes": "8m"}
    with settings(spark, two_files_per_task), task_counts(spark) as tasks_per_stage:
        relabelled_df = annotate.relabel_word_rate(
            spark, output, listing, keep=("utt_id",)
        )
    assert sum(n_tasks >= n_shards // 2 for n_tasks in tasks_per_stage) == 1
    assert collect_sorted(relabelled_df) == [
        (i, f"{i}.parquet", 1.5, "very slowly") for i in range(n_shards)
    ]


def test_describe_speaker_folder_avoids_one_task_per_speaker(
    spark, odd, tmp_path, output, shuffle_joins
):
    n_speakers = 40 + 4 * spark.sparkContext.defaultParallelism
    folder = tmp_path / "speakers"
    folder.mkdir()
    measures = [
        "utterance_pitch_mean",
        "utterance_pitch_std",
        "snr",
        "c50",
        "speaking_rate",
        "stoi",
        "si_sdr",
        "pesq",
    ]
    row = {"text": "one two", "file_name": "a.wav", "gender": "female"} | dict.fromkeys(
        measures, 3.0
    )
    for i in range(n_speakers):
        pq.write_table(
            pa.Table.from_pylist([row | {"utt_id": i}]),
            folder / f"{i}_Voice{i}.parquet",
        )
    listing = create_df(
        spark, "path string, seconds double", [("audio_outputs/a.wav", 2.0)]
    )
    echo_config = GenerationConfig(
        lambda: lambda requests: [
            request.messages[-1]["content"] for request in requests
        ],
        "echo",
    )
    scheme = read_settings(spark, odd).scheme("v2")
    with task_counts(spark) as tasks_per_stage:
        df = read_dataset(spark, str(folder))
        described_df = recipes.describe_speaker_folder(
            df, listing, scheme, PromptSettings(), output, echo_config
        )
    assert max(tasks_per_stage) < n_speakers
    contains_speaker_name = contains("text_description", "speaker_name")
    assert collect_sorted(described_df, "utt_id", "folder", contains_speaker_name) == [
        (i, f"{i}_Voice{i}", True) for i in range(n_speakers)
    ]


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, -1])
def test_only_final_stage_is_partitioned_by_speaker(
    spark, odd, output, monkeypatch, broadcast_bytes
):
    n_speakers = 40 + 4 * spark.sparkContext.defaultParallelism
    shards = [*(f"Voice_voice_{i}.parquet" for i in range(n_speakers)), None]
    measures = [
        "utterance_pitch_mean",
        "utterance_pitch_std",
        "snr",
        "c50",
        "speaking_rate",
        "stoi",
        "si_sdr",
        "pesq",
    ]
    snr_and_text = [(3.0, "one"), (3.0, "one two"), (None, "one two three")]
    records = [
        (3 * i + row_no, shard, row_no, *values)
        for i, shard in enumerate(shards)
        for row_no, values in enumerate(snr_and_text)
    ]
    df = create_df(
        spark, "utt_id long, shard string, row_no int, snr double, text string", records
    )
    constant_columns = {"split": "train", "file_name": "a.wav"} | {
        name: 3.0 for name in measures if name != "snr"
    }
    df = df.withColumns({name: lit(value) for name, value in constant_columns.items()})
    listing = create_df(
        spark, "path string, seconds double", [("audio_outputs/a.wav", 2.0)]
    )
    scheme = read_settings(spark, odd).scheme("v2")
    stages_read = []
    original_read = Run.read
    monkeypatch.setattr(
        Run,
        "read",
        lambda run, *args: stages_read.append(Path(run.path).parent.name)
        or original_read(run, *args),
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        described_df = recipes.describe_speaker_folder(
            df, listing, scheme, PromptSettings(), output
        )

    for stage in ("cleaned", "tagged", "relabelled"):
        assert (
            len(list(Path(output, stage).glob("run-*/data/**/*.parquet"))) < n_speakers
        )
    assert stages_read.count("described") == 1
    files = list(
        Path(output).glob("described/run-*/data/folder=*/split=train/*.parquet")
    )
    assert len({file.parent for file in files}) == n_speakers
    # A speaker whose rows span a task boundary gets one file from each task.
    assert len(files) < n_speakers + spark.sparkContext.defaultParallelism

    rates = [(0.5, RATE_CLASSES[0]), (1.0, RATE_CLASSES[-1])]
    expected = [
        (3 * i + row_no, shard or "", *rate)
        for i, shard in enumerate(shards)
        for row_no, rate in enumerate(rates)
    ]
    columns = "utt_id", "shard", "computed_rate", "speaking_rate"
    assert (
        collect_sorted(get_latest_run(spark, f"{output}/relabelled").read(), *columns)
        == expected
    )
    assert collect_sorted(described_df, *columns, "folder") == [
        (*row, f"{row[0] // 3}_Voice") for row in expected if row[1]
    ]
    assert get_latest_run(spark, f"{output}/cleaned").report(
        "dropped_rows"
    ).count() == len(shards)
    assert collect_sorted(
        get_latest_run(spark, f"{output}/described").report("misnamed_shards")
    ) == [("",)]
    assert collect_sorted(
        recipes.describe_speaker_folder(df, listing, scheme, PromptSettings(), output)
    ) == collect_sorted(described_df)
    assert len(list(Path(output).glob("*/run-*"))) == 4


def test_custom_shard_name_expression_is_evaluated_once(spark, capsys):
    df = spark.range(2).selectExpr("if(id = 0, 'adA_7', 'adA') AS shard")
    matched_df = with_file_speaker(df, reverse("shard")).filter(isnotnull("folder"))
    assert collect_sorted(matched_df) == [("adA_7", "7", "Ada", "7_Ada")]
    matched_df.explain()
    assert capsys.readouterr().out.count("reverse(") == 1
