"""Document column expressions shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
    split,
    struct,
    transform,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_of(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    # Splitting on a single literal character lets the JVM bypass its much slower regex engine.
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def row_key(*extra_columns: str) -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Keys sort by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    digest = xxhash64(text_of(), *extra_columns)
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), digest.alias("content")
    ).alias("row_key")
