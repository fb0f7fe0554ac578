"""Checkpoints of description runs. Each `checkpoint-<step>.json` lists the texts generated so far for a shard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    row_number,
)

from vocalog.functions.text import normalize_integer_string
from vocalog.operators.joins import lookup_join
from vocalog.session import materialize

_CHECKPOINT_NAME_PATTERN = r"\Acheckpoint-([0-9]+)\.json\z"

# Spark's JSON reader coerces numbers to strings and ignores trailing bytes, so contents are first
# validated against the grammar for a JSON list of strings.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_JSON_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"' + _WHITESPACE_PATTERN
)
_JSON_STRING_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_JSON_STRING_PATTERN}(?:,{_WHITESPACE_PATTERN}{_JSON_STRING_PATTERN})*+)?\]{_WHITESPACE_PATTERN}\z"


def _parse_checkpoint_steps(files: DataFrame) -> DataFrame:
    digits = normalize_integer_string(
        regexp_extract("file_name", _CHECKPOINT_NAME_PATTERN, 1)
    )
    return files.filter(col("file_name").rlike(_CHECKPOINT_NAME_PATTERN)).withColumns(
        {"digits": digits, "step": digits.try_cast("bigint")}
    )


def _get_latest_checkpoints(checkpoints: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` checkpoints per shard. Spark applies the limit in each task before the shuffle."""
    latest_first_window = Window.partitionBy("shard").orderBy(
        length("digits").desc(), desc("digits"), desc("file_name")
    )
    return checkpoints.withColumn(
        "place", row_number().over(latest_first_window)
    ).filter(col("place") <= limit)


def plan_rotation(files: DataFrame, limit: int | None = 1) -> DataFrame:
    """Mark each shard's latest `limit` checkpoints with `keep`; None or 0 keeps all. No files are deleted."""
    size = coalesce(octet_length("content").cast("bigint"), lit(0))
    checkpoints = _parse_checkpoint_steps(files).select(
        "shard", "file_name", "step", size.alias("n_bytes")
    )
    if not limit:
        flagged_df = checkpoints.withColumn("keep", lit(True))
    else:
        retained_df = _get_latest_checkpoints(
            _parse_checkpoint_steps(files), limit
        ).select("shard", "file_name", lit(True).alias("keep"))
        flagged_df = checkpoints.join(
            retained_df, ["shard", "file_name"], "left"
        ).fillna({"keep": False})
    return flagged_df.select("shard", "file_name", "step", "keep", "n_bytes")


def find_corrupt_checkpoints(files: DataFrame) -> DataFrame:
    """Return the checkpoints whose content is not a valid JSON list of strings."""
    is_valid = col("content").rlike(_JSON_STRING_LIST_PATTERN)
    return (
        _parse_checkpoint_steps(files)
        .filter(~is_valid.eqNullSafe(True))
        .select("shard", "file_name", "step")
    )


def with_restored_texts(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add `resumed_step` and `restored_text` from each shard's latest valid checkpoint."""
    valid_df = _parse_checkpoint_steps(files).filter(
        col("content").rlike(_JSON_STRING_LIST_PATTERN)
    )
    latest_df = materialize(
        _get_latest_checkpoints(valid_df, 1).select("shard", "step", "content")
    )
    texts = posexplode(from_json("content", "array<string>")).alias(
        "row_no", "restored_text"
    )
    steps = latest_df.select("shard", col("step").alias("resumed_step"))
    with_step_df = lookup_join(df, steps, ["shard"], spread_by="row_no").fillna(
        {"resumed_step": 0}
    )
    restored_df = with_step_df.join(
        latest_df.select("shard", texts), ["shard", "row_no"], "left"
    )
    return restored_df.select(*with_step_df.columns, "restored_text")
