"""Read large CSV files in parallel, with support for multiline quoted fields.

Files are split into chunks at line boundaries. A line either starts a record or continues a quoted field, which cannot
be determined from the chunk alone. The first pass therefore scans each chunk under both assumptions and records the end
states. Window functions over these small summaries resolve each chunk's actual start and its first record and line
numbers, and a second pass reads the records. No text is shuffled, and the result does not depend on the chunk size.
"""

import math
import re
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lag, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vocalog.session import materialize, materialize_and_sum
from vocalog.sources.files import Folder
from vocalog.sources.filesystem import is_file, open_in_task
from vocalog.sources.tree import list_tree

PIECE_BYTES = 32 * 2**20

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_FILE_OPEN_COST_BYTES = 2**16
_RECORDS_PER_BATCH = 10_000
_SEARCH_BYTES = 2**16

# A quote opens a quoted field only if it is the field's first character; anywhere else it is a literal.
_QUOTED_FIELD_TAIL_PATTERN = rb'(?:[^"]++|"")*+"[^,\n]*+'
_FIELD_PATTERN = rb'(?:"%b|(?!")[^,\n]*+)' % _QUOTED_FIELD_TAIL_PATTERN
_RECORD_PATTERN = re.compile(
    rb"%b(?:,%b)*+(?:\n|\Z)" % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_RECORD_TAIL_PATTERN = re.compile(
    rb"%b(?:,%b)*+(?:\n|\Z)" % (_QUOTED_FIELD_TAIL_PATTERN, _FIELD_PATTERN)
)
_LINE_PATTERN = re.compile(rb"[^\n]*+(?:\n|\Z)")

_CHUNK_SCAN_SCHEMA = """path string, piece long, begin long, end long, n_lines long, ends_quoted boolean, n_records long,
    resumed_at long, stays_quoted boolean, n_later_records long"""
_RECORD_SCHEMA = (
    "path string, record_no long, line_no long, line string, unclosed boolean"
)


def read_csv_records(
    spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read a single file, or all `.csv` files in a folder tree, with `read_records`."""
    tree = list_tree(spark, path).whole()
    return read_records(
        tree.folder,
        tree.files() if is_file(spark, path) else tree.files(".csv"),
        piece_bytes,
    )


def read_records(
    folder: Folder,
    files: DataFrame,
    piece_bytes: int = PIECE_BYTES,
    quoting: bool = True,
) -> DataFrame:
    """Read the records of UTF-8 `files`, given by `path` and `size_bytes`. Without `quoting`, each line is a record.

    Each row has the file's `path`, a zero-based `record_no`, the one-based `line_no` where the record starts, and its
    text in `line`, without the trailing LF or CRLF. Empty lines between records are skipped. A record with an
    unterminated quote consumes the rest of its file; it is flagged as `unclosed`, and only its first line is returned.
    """
    if piece_bytes < 1:
        raise ValueError("piece_bytes must be at least 1")
    pattern = _RECORD_PATTERN if quoting else _LINE_PATTERN
    files, cost_bytes = materialize_and_sum(
        files.where("size_bytes > 0"), col("size_bytes") + _FILE_OPEN_COST_BYTES
    )
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(cost_bytes / max(piece_bytes, PIECE_BYTES)))

    def map_chunks(
        chunks: DataFrame,
        read_fn: Callable[[pa.NativeFile, dict], Iterator[tuple]],
        schema: str,
    ) -> DataFrame:
        row_type = to_arrow_type(StructType.fromDDL(schema))

        def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            fs, root = open_in_task(folder.root)
            for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
                with fs.open_input_file(f"{root}/{chunk['path']}") as file:
                    yield from ((chunk["path"], *row) for row in read_fn(file, chunk))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(iter_rows(batches), _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        return chunks.repartition(n_tasks, "path", "piece").mapInArrow(
            process_partition, schema
        )

    chunks = files.select(
        "path",
        expr(f"explode(sequence(0L, (size_bytes - 1) div {piece_bytes})) AS piece"),
    )
    chunk_stats = map_chunks(
        chunks,
        lambda file, chunk: [_scan_chunk(file, chunk["piece"], piece_bytes, pattern)],
        _CHUNK_SCAN_SCHEMA,
    )
    return map_chunks(
        materialize(_resolve_chunk_boundaries(chunk_stats)),
        lambda file, chunk: _read_chunk(file, chunk, pattern),
        _RECORD_SCHEMA,
    )


def _resolve_chunk_boundaries(chunk_stats: DataFrame) -> DataFrame:
    """Add each chunk's initial `quoted` state, `record_no` and `line_no`, and the end offset of its last record.

    A chunk that ends in the same quote state under both assumptions is a synchronization point. Each chunk after it
    either preserves or toggles that state.
    """
    file_window = Window.partitionBy("path").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy("path")
        .orderBy(desc("piece"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segmented_df = chunk_stats.withColumn(
        "n_settled",
        count_if(col("ends_quoted") == col("stays_quoted")).over(file_window),
    )
    n_toggles = count_if("ends_quoted").over(
        Window.partitionBy("path", "n_settled").orderBy("piece")
    )
    resolved_df = segmented_df.withColumn("open", n_toggles % 2 == 1).withColumn(
        "quoted", lag("open", 1, False).over(file_window)
    )
    n_records = when(col("quoted"), col("n_later_records")).otherwise(col("n_records"))
    return resolved_df.withColumns(
        {
            "record_no": coalesce(F.sum(n_records).over(preceding_window), lit(0)),
            "line_no": coalesce(F.sum("n_lines").over(preceding_window), lit(0)) + 1,
            "closed_at": F.min("resumed_at").over(following_window),
        }
    )


def _scan_chunk(
    file: pa.NativeFile, chunk_index: int, piece_bytes: int, pattern: re.Pattern
) -> tuple:
    begin, end = (
        _find_next_line_start(file, index * piece_bytes)
        for index in (chunk_index, chunk_index + 1)
    )
    data = file.read_at(end - begin, begin)

    def scan_from(start: int) -> tuple[bool, int]:
        end_offsets = [stop for _, stop in _iter_record_spans(data, start, pattern)]
        return end_offsets[-1:] == [None], len(end_offsets)

    tail_match = pattern is not _LINE_PATTERN and _RECORD_TAIL_PATTERN.match(data)
    stats_if_quoted = (
        (begin + tail_match.end(), *scan_from(tail_match.end()))
        if tail_match
        else (None, True, 0)
    )
    return chunk_index, begin, end, data.count(b"\n"), *scan_from(0), *stats_if_quoted


def _read_chunk(
    file: pa.NativeFile, chunk: dict, pattern: re.Pattern
) -> Iterator[tuple]:
    begin = chunk["begin"]
    line_no = chunk["line_no"]
    prev_start = 0
    first_offset = chunk["resumed_at"] if chunk["quoted"] else begin
    if first_offset is None:
        return
    data = file.read_at(chunk["end"] - begin, begin)
    for record_no, (start, stop) in enumerate(
        _iter_record_spans(data, first_offset - begin, pattern), chunk["record_no"]
    ):
        line_no = line_no + data.count(b"\n", prev_start, start)
        prev_start = start
        unclosed = stop is None and chunk["closed_at"] is None
        record = _LINE_PATTERN.match(data, start)[0] if unclosed else data[start:stop]
        if stop is None and not unclosed:
            record += file.read_at(chunk["closed_at"] - chunk["end"], chunk["end"])
        yield record_no, line_no, record.removesuffix(b"\n").removesuffix(b"\r").decode(
            errors="replace"
        ), unclosed


def _iter_record_spans(
    data: bytes, start: int, pattern: re.Pattern
) -> Iterator[tuple[int, int | None]]:
    """Yield the start and end offsets of each non-empty record. The last end is None if the data ends inside quotes."""
    while start < len(data):
        record_match = pattern.match(data, start)
        if not record_match:
            yield start, None
            return
        if not data.startswith((b"\n", b"\r\n"), start):
            yield record_match.span()
        start = record_match.end()


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after `offset`, or the file size if there is none."""
    if not offset:
        return len(_BYTE_ORDER_MARK) * (
            file.read_at(len(_BYTE_ORDER_MARK), 0) == _BYTE_ORDER_MARK
        )
    for start in range(offset - 1, file.size(), _SEARCH_BYTES):
        if (newline_index := file.read_at(_SEARCH_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return file.size()
