"""Column expressions for file names and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

AUDIO_FOLDER = "audio_outputs/"
SHARD_SUFFIX = ".parquet"


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def parent(path: Column | str) -> Column:
    """Return the parent directory of a relative path, or an empty string for a bare file name."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def percent_decode(path: Column) -> Column:
    """Decode a path that Spark percent-encoded, treating plus signs as literals rather than spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def strip_suffix(name: Column, suffix: str) -> Column:
    return when(
        name.endswith(suffix), left(name, length(name) - len(suffix))
    ).otherwise(name)


def split_shard_name(shard: Column) -> Column:
    """Strip the extension from a shard name and split it on underscores."""
    return split(strip_suffix(shard, SHARD_SUFFIX), "_")


def export_file_name(shard: Column, row_no: Column) -> Column:
    """Build the audio export path for a shard row, relative to the export directory."""
    stem = strip_suffix(shard, SHARD_SUFFIX)
    return concat(
        lit(AUDIO_FOLDER), stem, lit("_row"), row_no.cast("string"), lit(".wav")
    )


def export_file_path(file_name: Column) -> Column:
    """Prefix an exported file's name with `AUDIO_FOLDER` unless it already has that prefix."""
    return replace(
        concat(lit(AUDIO_FOLDER), file_name), lit(AUDIO_FOLDER * 2), lit(AUDIO_FOLDER)
    )


def preview_name(path: Column, row_no: Column) -> Column:
    """Return the original file name with a WAV extension, or `audio_<row_no>.wav` if the audio has no path."""
    name = base_name(path)
    stem = regexp_replace(name, r"(?s)\A(\.*+[^.].*)\.[^.]*\z", "$1")
    return (
        when(
            path.isNull() | (path == ""),
            concat(lit("audio_"), row_no.cast("string"), lit(".wav")),
        )
        .when(name.rlike(r"(?is)[^.].*\.wav\z"), name)
        .otherwise(concat(stem, lit(".wav")))
    )


def extract_speaker_from_path(path: Column, prefix: str) -> Column:
    """Extract the speaker from `<prefix><speaker>/.../<name>.wav`, or return null if the path does not match."""
    relative_path = substr(path, lit(len(prefix) + 1))
    speaker = nullif(regexp_extract(relative_path, r"\A([^/]+)/", 1), lit(""))
    return when(path.startswith(prefix) & path.endswith(".wav"), speaker)
