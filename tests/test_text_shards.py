"""Tests for multiline CSV records and mixed-format folders. All files, including the corrupt ones, are synthetic."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc

from tests.helpers import settings, task_counts, collect_sorted
from vocalog.functions import csv as csv_columns
from vocalog.plans import ingest
from vocalog.plans.strict import DataValidationError
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.records import read_csv_records


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in put").mkdir()
    return tmp_path / "in put"


def parse_with_python(text):
    reader = csv.reader(io.StringIO(text, newline="\n"))
    start_line = 1
    records = []
    for fields in reader:
        if fields:
            records.append(
                (len(records), start_line, [field or None for field in fields])
            )
        start_line = reader.line_num + 1
    return records


@pytest.mark.parametrize("piece_bytes", [1, 13, 10**6])
def test_records_match_python_csv_reader_for_any_split_size(spark, folder, piece_bytes):
    rng = random.Random(piece_bytes)
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        '",',
        ',"',
        '"\n',
    ]
    texts = {f"{i}.csv": "".join(rng.choices(tokens, k=3 * i)) for i in range(40)}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    records = read_csv_records(spark, str(folder), piece_bytes)
    actual = collect_sorted(
        records,
        "path",
        "record_no",
        "line_no",
        csv_columns.well_quoted("line"),
        csv_columns.fields("line"),
    )
    expected = [
        (name, *record)
        for name in sorted(texts)
        for record in parse_with_python(texts[name])
    ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    well_quoted_pairs = [
        (actual_row[4], expected_row[3])
        for actual_row, expected_row in zip(actual, expected)
        if actual_row[3]
    ]
    assert len(well_quoted_pairs) > 100 and all(
        actual_fields == expected_fields
        for actual_fields, expected_fields in well_quoted_pairs
    )


def test_manifest_ingestion_preserves_transcripts_and_reports_malformed_records(
    spark, folder, output
):
    text = '﻿"text",audio\r\n" One,\r\n""two""\n",a.wav\n\n6" nail,b.wav\nx,y,z\n,c.wav\n"open,d.wav\nlost,e.wav\n'
    (folder / "m.txt").write_bytes(text.encode())
    records = read_csv_records(spark, str(folder / "m.txt"), piece_bytes=9)
    assert collect_sorted(
        ingest.store_manifest_records(records, output, text_column="text")
    ) == [
        ("m.txt", 1, 2, "a.wav", ' One,\r\n"two"\n', "train"),
        ("m.txt", 2, 6, "b.wav", '6" nail', "train"),
        ("m.txt", 4, 8, "c.wav", None, "train"),
    ]
    rejected = collect_sorted(
        get_latest_run(spark, output).report("rejected_lines"),
        "line_no",
        "line",
        "problem",
    )
    assert rejected == [
        (7, "x,y,z", "surplus_fields"),
        (9, '"open,d.wav', "broken_quoting"),
    ]


def test_csv_json_and_orc_shards_are_converted_to_merged_schema(spark, folder, output):
    (folder / "a.csv").write_text(
        'n,code,text\n1,007,"two\nlines"\n2,8,x,surplus\n3.5,9\n'
    )
    (folder / "b.csv").write_text("text,a.b,shard\n 1,true,own\n")
    lines = [
        '{"n":4,"tags":["x"],"code":1.50}',
        '{"n":5',
        '{"n":6}{"n":7}',
        "8",
        '{"n":NaN,"text":""}',
    ]
    (folder / "c.jsonl").write_text("\n".join(lines))
    orc.write_table(
        pa.table({"n": pa.array([9], pa.int8()), "text": [10]}), folder / "d é.orc"
    )
    (folder / "e.orc").write_bytes(b"junk")
    (folder / "notes.txt").write_text("ignored")

    df = ingest.convert_mixed_shards(spark, str(folder), output, piece_bytes=16)
    assert dict(df.drop("shard", "record_no").dtypes) == {
        "n": "double",
        "text": "string",
        "code": "string",
        "a.b": "boolean",
        "source_shard": "string",
        "tags": "array<string>",
    }
    assert collect_sorted(
        df.selectExpr(
            "shard", "record_no", "string(n)", "code", "text", "tags", "`a.b`"
        )
    ) == [
        ("a.parquet", 0, "1.0", "007", "two\nlines", None, None),
        ("a.parquet", 2, "3.5", "9", None, None, None),
        ("b.parquet", 0, None, None, " 1", None, True),
        ("c.parquet", 0, "4.0", "1.5", None, ["x"], None),
        ("c.parquet", 4, "NaN", None, "", None, None),
        ("d é.parquet", 0, "9.0", None, "10", None, None),
    ]
    run = get_latest_run(spark, output)
    expected_corrupt = [
        ("a.csv", 1, "2,8,x,surplus"),
        *(("c.jsonl", i, lines[i]) for i in (1, 2, 3)),
    ]
    assert (
        collect_sorted(run.report("corrupt_records"), "path", "record_no", "raw")
        == expected_corrupt
    )
    assert sorted(
        dict(collect_sorted(run.report("shards"), "path", "lacking"))["a.csv"]
    ) == ["a.b", "shard", "tags"]
    assert collect_sorted(run.report("unreadable_files"), "path") == [("e.orc",)]


def test_large_shard_is_converted_in_parallel_and_preserves_order(
    spark, folder, output
):
    (folder / "a.csv").write_text("n\n" + "".join(f"{i}\n" for i in range(3000)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ingest.convert_mixed_shards(spark, str(folder), output, piece_bytes=500)
    parts = sorted(
        Path(get_latest_run(spark, output).path).glob("data/shard=a.parquet/part-*")
    )
    assert len(parts) > 1
    assert [
        n for part in parts for n in pq.ParquetFile(part).read()["n"].to_pylist()
    ] == list(range(3000))

    (folder / "a.json").write_text("{}")
    with pytest.raises(DataValidationError, match="base name"):
        ingest.convert_mixed_shards(spark, str(folder), output)


def test_additional_orc_schemas_do_not_add_full_scans(spark, tmp_path):
    def count_stages(n_schemas):
        (folder := tmp_path / str(n_schemas)).mkdir()
        for i in range(4):
            orc.write_table(
                pa.table({f"c{i % n_schemas}": [i, None]}), folder / f"{i}.orc"
            )
        with task_counts(spark) as tasks_per_stage:
            df = ingest.convert_mixed_shards(spark, str(folder), str(folder / "out"))
        assert collect_sorted(df, "shard", "record_no") == [
            (f"{i}.parquet", record_no) for i in range(4) for record_no in (0, 1)
        ]
        return sum(map(bool, tasks_per_stage))

    assert count_stages(4) <= count_stages(1) + 3


def test_record_numbers_are_preserved_with_file_splits_empty_records_and_duplicates(
    spark, folder, output
):
    numbers = random.Random(1).sample(range(10**9), 9000)
    orc.write_table(
        pa.table({"n": numbers}), folder / "split.orc", stripe_size=1024, batch_size=500
    )
    orc.write_table(pa.table({"n": pa.array([], pa.int64())}), folder / "rowless.orc")
    (folder / "a.csv").write_text('n,m\n1,2,3\n1,2,3\n,\n4\n4\n"x"y\n')
    (folder / "b.json").write_text('{}\n{"n":null}\n{"n":5\n{"n":5\n')
    (folder / "header.csv").write_text("n\n")
    (folder / "nothing.csv").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = ingest.convert_mixed_shards(spark, str(folder), output)

    run = get_latest_run(spark, output)
    parts = [
        pq.ParquetFile(part).read()
        for part in sorted(Path(run.path).glob("data/shard=split.parquet/part-*"))
    ]
    stored_columns = pa.concat_tables(parts).to_pydict()
    assert len(parts) > 1 and (stored_columns["record_no"], stored_columns["n"]) == (
        list(range(9000)),
        numbers,
    )
    assert collect_sorted(
        df.filter("shard != 'split.parquet'"), "shard", "record_no", "n"
    ) == [
        ("a.parquet", 2, None),
        ("a.parquet", 3, 4),
        ("a.parquet", 4, 4),
        ("b.parquet", 0, None),
        ("b.parquet", 1, None),
    ]
    assert collect_sorted(
        run.report("corrupt_records"), "path", "record_no", "raw"
    ) == [
        ("a.csv", 0, "1,2,3"),
        ("a.csv", 1, "1,2,3"),
        ("a.csv", 5, '"x"y'),
        ("b.json", 2, '{"n":5'),
        ("b.json", 3, '{"n":5'),
    ]
    missing_columns = dict(collect_sorted(run.report("shards"), "path", "lacking"))
    assert [missing_columns[name] for name in ("a.csv", "b.json", "nothing.csv")] == [
        [],
        ["m"],
        ["n", "m"],
    ]
