"""Unicode-aware text expressions. No Unicode normalization is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    nullif,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return regexp_extract(text, r"(?s)\A\p{IsWhite_Space}*+(.*\P{IsWhite_Space})", 1)


def count_tokens(text: Column | str) -> Column:
    """Count whitespace-delimited tokens, returning 0 for null text."""
    return array_size(
        array_remove(split(coalesce(text, lit("")), r"\p{IsWhite_Space}"), "")
    )


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words, defined as maximal runs of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def gaps(text: Column | str) -> Column:
    """Return the separators before, between and after the `words`. There is always one more separator than words."""
    return split(lower(text), r"\p{L}+")


def normalize_integer_string(text: Column) -> Column:
    """Strip leading zeros from a digit string, or return null for any other input.

    The result remains a string to avoid integer overflow.
    """
    digits = text.cast("string")
    return when(
        digits.rlike(r"\A[0-9]+\z"), regexp_replace(digits, r"\A0+(?=[0-9])", "")
    )


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def strip_echoed_prompt(response: Column, prompt: Column) -> Column:
    """Remove the echoed prompt by dropping the first `length(prompt)` characters of the model's response."""
    return substr(response, length(prompt) + 1)


def extract_quoted_keywords(prompt: Column | str) -> Column:
    """Extract the distinct non-empty single-quoted strings, pairing quotes from left to right."""
    return array_distinct(
        array_remove(regexp_extract_all(prompt, lit("'([^']*)'"), 1), "")
    )


def contains_keyword(text: Column, keyword: Column) -> Column:
    """Return whether the text contains the keyword with no adjacent letters. The keyword must have no single quotes.

    The keyword is prepended to the text and matched by backreference, so all rows share one compiled
    regex and no escaping is needed. The search starts just before the keyword's first occurrence.
    """
    search_text = substr(text, greatest(position(keyword, text) - 1, lit(1)))
    prefixed_text = concat(keyword, lit("'"), search_text)
    return text.contains(keyword) & prefixed_text.rlike(
        r"(?s)\A([^']*+)'(?:.*?\P{L})??\1(?!\p{L})"
    )
