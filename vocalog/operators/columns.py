"""Helpers for validating and renaming columns, and for reshaping and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from vocalog.functions.numbers import present


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], operation: str
) -> None:
    """Fail fast with a ValueError that lists every missing column."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise ValueError(
            f"{operation} needs the columns {missing}; the input has {df.columns}"
        )


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `withColumnsRenamed`, this raises if a column is missing."""
    require_columns(df, new_names, "Renaming")
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def move_column_first(df: DataFrame, column: str) -> DataFrame:
    return df.select(column, *(f"`{name}`" for name in df.columns if name != column))


def split_names(names: str | Sequence[str]) -> list[str]:
    """Return a list of names from a sequence or a string of the form `a+b`."""
    return names.split("+") if isinstance(names, str) else list(names)


def unpivot_entries(
    df: DataFrame,
    id_columns: Sequence[str],
    name: str,
    entries: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and entry, with the entry's key in column `name`, followed by its columns."""
    structs = [
        struct(
            lit(key).alias(name),
            *(value.alias(column) for column, value in columns.items()),
        )
        for key, columns in entries.items()
    ]
    return df.select(*id_columns, inline(array(*structs)))


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `measure` and `value` rows, dropping missing values."""
    return df.unpivot(list(id_columns), list(measures), "measure", "value").filter(
        present("value").isNotNull()
    )


def union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_coercing_to_string(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like `union`, but cast a column to string if it is a string in any input, e.g. a rate binned into a keyword."""
    string_columns = {
        name for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }
    casts = [
        {
            name: col(quoted(name)).cast("string")
            for name in string_columns.intersection(df.columns)
        }
        for df in dfs
    ]
    return union([df.withColumns(df_casts) for df, df_casts in zip(dfs, casts)])


@dataclass(frozen=True)
class UnionSource:
    """One input of a union, with the renames that map its columns to the shared schema."""

    name: str | int
    rows: DataFrame
    new_names: Mapping[str, str] = field(default_factory=dict)


def union_sources(
    sources: Sequence[UnionSource], name_column: str = "source"
) -> DataFrame:
    """Apply each source's renames and union them, recording the source name in `name_column`."""
    if not sources:
        raise ValueError("A union needs at least one source")
    return union(
        [
            rename(source.rows, source.new_names).withColumn(
                name_column, lit(source.name)
            )
            for source in sources
        ]
    )


def with_numeric_speaker_id(df: DataFrame) -> DataFrame:
    """Cast `speaker_id` to bigint; ids that are not 1 to 18 digits become null."""
    speaker_id = col("speaker_id").cast("string")
    return df.withColumn(
        "speaker_id",
        when(speaker_id.rlike(r"\A[0-9]{1,18}\z"), speaker_id.cast("bigint")),
    )
