"""Read a folder of CSV, JSON and ORC shards with different columns into a unified schema.

Each text format is read in a single scan regardless of headers, and ORC files in one scan per schema. Columns are
matched by name. Conflicting types are widened to long if all are integral, to double if all are integral or floating
point, and to string otherwise, so that no value is dropped.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
)

from vocalog.functions import csv
from vocalog.functions.literals import nested_literal
from vocalog.functions.text import empty_to_null
from vocalog.operators.columns import quoted, union
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.ranking import with_position
from vocalog.session import defaults, materialize, stage
from vocalog.sources.files import Folder
from vocalog.sources.filesystem import escape_glob
from vocalog.sources.footers import read_grouped_by_schema, with_footer_metadata
from vocalog.sources.records import PIECE_BYTES, read_records
from vocalog.sources.small_files import batched_file_listing
from vocalog.sources.tree import list_tree

# Maps file extensions to formats. JSON files contain one object per line.
FORMATS = {"csv": "csv", "json": "json", "jsonl": "json", "orc": "orc"}

# Values with leading zeros or a plus sign are treated as identifiers, since a numeric cast would drop those characters.
_INTEGER_PATTERN = r"\A(?:0|-?[1-9][0-9]*)\z"
_NUMBER_PATTERN = r"\A(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN|nan|-?Infinity|-?inf)\z"
# When partitioning by the header flag, a task sorts its rows unless it is allowed more than the two writers it needs.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class MixedShards:
    """The input `files` (`path` and `format`), their `records`, the `columns` of each file, and the `unreadable` files.

    Each record has its file's `path`, a zero-based `record_no`, and its `values`. The `corrupt` records are kept
    separately, with their `raw` text instead. `sizes` gives `n_rows` per `path`, counting valid and corrupt records.
    """

    files: DataFrame
    records: DataFrame
    corrupt: DataFrame
    sizes: DataFrame
    columns: DataFrame
    unreadable: DataFrame


@dataclass(frozen=True)
class _Scan:
    """The valid records of one scan, the candidate `types` per column, and a function to read a column as a given type.

    `outline` has `path`, `record_no` and `raw` for a subset of records, including all corrupt ones and each file's last.
    """

    records: DataFrame
    outline: DataFrame
    columns: DataFrame
    types: Mapping[str, Collection[DataType]]
    value: Callable[[str, DataType], Column]


def read_mixed_shards(
    spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES
) -> MixedShards:
    """Read the top-level files of a folder whose extension is in `FORMATS`.

    A CSV record is corrupt if its quoting is malformed or it has more fields than the header. A JSON line is corrupt if
    it is not exactly one object. Empty and missing CSV fields are read as null.
    """
    tree = list_tree(spark, path, max_depth=1).whole()
    file_format = nested_literal(FORMATS, "map<string, string>")[
        substring_index("path", ".", -1)
    ]
    listed_files = tree.files(*(f".{extension}" for extension in FORMATS)).filter(
        ~col("path").startswith("_")
    )
    files = materialize(listed_files.withColumn("format", file_format))
    formats = {name for (name,) in files.select("format").distinct().collect()}
    footers = materialize(
        with_footer_metadata(tree.folder, files.filter("format = 'orc'"), "orc")
    )
    orc_scans = _scan_orc(tree.folder, footers.filter(isnotnull("layout")))
    text_scans = []
    if "csv" in formats:
        text_scans.append(
            _scan_csv(tree.folder, files.filter("format = 'csv'"), piece_bytes)
        )
    if "json" in formats:
        text_scans.append(
            _scan_json(tree.folder, files.filter("format = 'json'"), piece_bytes)
        )
    scans = orc_scans + text_scans

    candidate_types = defaultdict(set)
    for name, types in (column for scan in scans for column in scan.types.items()):
        candidate_types[name].update(types)
    if not candidate_types:
        raise FileNotFoundError(f"No readable CSV, JSON or ORC file in {path}")
    if len({name.lower() for name in candidate_types}) < len(candidate_types):
        raise ValueError(
            f"Some of the columns {sorted(candidate_types)} differ only in case"
        )
    schema = {name: common_type(types) for name, types in candidate_types.items()}

    def align_to_schema(scan: _Scan, *position_columns: str) -> DataFrame:
        values = (
            (
                scan.value(name, dtype) if name in scan.types else lit(None).cast(dtype)
            ).alias(name)
            for name, dtype in schema.items()
        )
        return scan.records.select(
            "path", *position_columns, struct(*values).alias("values")
        )

    record_dfs = [align_to_schema(scan, "record_no") for scan in text_scans]
    if orc_scans:
        orc_df = union(
            [align_to_schema(scan, "block", "within_block") for scan in orc_scans]
        )
        numbered_df = with_position(orc_df, ["path"], ["block"], counter="within_block")
        record_dfs.append(
            numbered_df.select("path", col("position").alias("record_no"), "values")
        )
    summary_df = union(
        [scan.outline.select("path", "record_no", "raw") for scan in scans]
    )
    return MixedShards(
        files=files,
        records=union(record_dfs),
        corrupt=summary_df.filter(isnotnull("raw")),
        sizes=summary_df.groupBy("path").agg((F.max("record_no") + 1).alias("n_rows")),
        columns=union([scan.columns for scan in scans]),
        unreadable=footers.filter(isnull("layout")).select("path", "error"),
    )


def common_type(types: Collection[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if types and all(isinstance(dtype, IntegralType) for dtype in types):
        return LongType()
    if types and all(
        isinstance(dtype, (IntegralType, FloatType, DoubleType)) for dtype in types
    ):
        return DoubleType()
    return StringType()


def _parse_as_type(text: Column, dtype: DataType) -> Column:
    return text.cast(dtype) if isinstance(dtype, AtomicType) else from_json(text, dtype)


def _summarize_cells(cells: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate all required record metadata in a single pass over the cells.

    Keeps one row per corrupt record. Valid cells are deduplicated by file and `group_columns`, keeping the last.
    """
    corrupt_no = when(isnotnull("raw"), col("record_no")).alias("corrupt_no")
    summary_df = cells.groupBy("path", "raw", corrupt_no, *group_columns).agg(
        F.max("record_no").alias("record_no")
    )
    return materialize(summary_df.drop("corrupt_no"))


def _scan_csv(folder: Folder, files: DataFrame, piece_bytes: int) -> _Scan:
    parsed_columns = {
        "fields": csv.fields("line"),
        "well_quoted": csv.well_quoted("line"),
        "header": col("record_no") == 0,
    }
    with defaults(files.sparkSession, _UNSORTED_WRITE_CONF):
        lines = stage(
            read_records(folder, files, piece_bytes).withColumns(parsed_columns),
            partition_by=("header",),
        )
    names = transform(
        "fields", lambda name, i: coalesce(name, concat(lit("_c"), i.cast("string")))
    )
    headers = measured(lines.filter("header").select("path", names.alias("names")))
    if ambiguous_header := headers.rows.filter(
        size(array_distinct("names")) < size("names")
    ).first():
        raise ValueError(f"The header of {ambiguous_header.path} names a column twice")
    is_corrupt = ~col("well_quoted") | (size("fields") > size("names"))
    records = lookup_join(
        lines.filter("NOT header"), headers, ["path"], spread_by="record_no"
    ).withColumns(
        {"record_no": col("record_no") - 1, "raw": when(is_corrupt, col("line"))}
    )

    value = col("fields")
    inferred_type = (
        when(
            value.rlike(_INTEGER_PATTERN),
            when(value.try_cast("long").isNotNull(), "long").otherwise("string"),
        )
        .when(value.rlike(_NUMBER_PATTERN), "double")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "string")
    )
    cells = inline_outer(when(~is_corrupt, arrays_zip("names", "fields")))
    summary_df = _summarize_cells(
        records.select("path", "record_no", "raw", cells).withColumn(
            "kind", inferred_type
        ),
        "names",
        "kind",
    )
    columns_df = headers.rows.select(
        "path", posexplode("names").alias("place", "column")
    )
    types = {
        name: []
        for name, _ in columns_df.groupBy("column")
        .min("place")
        .orderBy("min(place)", "column")
        .collect()
    }
    for name, type_name in (
        summary_df.select("names", "kind").dropna().distinct().collect()
    ):
        types[name].append(DataType.fromDDL(type_name))

    def get_value(name: str, target_type: DataType) -> Column:
        return _parse_as_type(
            get("fields", (array_position("names", name) - 1).cast("int")), target_type
        )

    return _Scan(
        records.filter(~is_corrupt),
        summary_df,
        columns_df.drop("place"),
        types,
        get_value,
    )


def _scan_json(folder: Folder, files: DataFrame, piece_bytes: int) -> _Scan:
    # Wrap each line in an array so that trailing text fails to parse instead of being ignored. Values stay strings.
    objects = from_json(
        concat(lit("["), "line", lit("]")), "array<map<string, string>>"
    )
    lines = read_records(folder, files, piece_bytes, quoting=False).withColumn(
        "objects", objects
    )
    members = when(array_size("objects") == 1, col("objects")[0])
    raw = when(members.isNull(), col("line"))
    records = stage(
        lines.select("path", "record_no", raw.alias("raw"), members.alias("members"))
    )
    summary_df = _summarize_cells(
        records.withColumn("column", explode_outer(map_keys("members"))), "column"
    )
    columns_df = summary_df.select("path", "column").dropna()
    extensions = ",".join(
        extension for extension, name in FORMATS.items() if name == "json"
    )
    with batched_file_listing(spark := files.sparkSession):
        inferred_df = spark.read.json(
            f"{escape_glob(folder.root)}/*.{{{extensions}}}", dropFieldIfAllNull=True
        )
    names = sorted(name for (name,) in columns_df.select("column").distinct().collect())
    types = {
        name: [field.dataType for field in inferred_df.schema if field.name == name]
        for name in names
    }

    def get_value(name: str, target_type: DataType) -> Column:
        text = col("members")[name]
        # Spark returns NaN in quotes, and its schema inference treats an empty string as a null of any type.
        return (
            text
            if target_type == StringType()
            else _parse_as_type(empty_to_null(btrim(text, lit('"'))), target_type)
        )

    return _Scan(
        records.filter(isnull("raw")), summary_df, columns_df, types, get_value
    )


def _scan_orc(folder: Folder, footers: DataFrame) -> list[_Scan]:
    def build_scan(layout: str, df: DataFrame) -> _Scan:
        records = df.select(
            folder.scanned_file().alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("within_block"),
            struct(*map(quoted, df.columns)).alias("row"),
        )

        def get_value(name: str, target_type: DataType) -> Column:
            source_type = df.schema[name].dataType
            value = col("row")[name]
            return (
                value
                if source_type == target_type
                else (
                    value.cast(target_type)
                    if isinstance(source_type, AtomicType)
                    else to_json(value)
                )
            )

        files = footers.filter(col("layout") == layout)
        summary_df = files.selectExpr(
            "path", "n_rows - 1 AS record_no", "string(NULL) AS raw"
        )
        columns_df = files.select("path", explode("columns").alias("column"))
        return _Scan(
            records,
            summary_df,
            columns_df,
            {field.name: [field.dataType] for field in df.schema},
            get_value,
        )

    return [
        build_scan(layout, df)
        for layout, df in read_grouped_by_schema(folder, footers, "orc").items()
    ]
