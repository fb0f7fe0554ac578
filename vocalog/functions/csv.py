"""Column expressions for parsing CSV records stored in a string column.

A field may be enclosed in double quotes, with inner quotes escaped by doubling. Quotes in unquoted fields are literal,
backslashes are always literal, and whitespace is not trimmed. Spark's built-in parser is avoided because it silently
repairs malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    substr,
    transform,
    when,
)

from vocalog.functions.text import empty_to_null

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'


def fields(record: Column | str) -> Column:
    """Parse a `well_quoted` record into an array of values. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return empty_to_null(when(field.startswith('"'), unescaped).otherwise(field))

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",{_FIELD_PATTERN}")), unquote
    )


def well_quoted(record: Column | str) -> Column:
    """Return whether every quoted field is closed and has no characters after its closing quote."""
    return rlike(record, lit(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"))
