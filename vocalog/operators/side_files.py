"""Parse transcripts, manifests, rosters and sample lists from rows of `path`, `line_no` and `line`."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    lower,
    max_by,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from vocalog.functions import csv, paths, text
from vocalog.operators.changes import row_digest
from vocalog.operators.joins import lookup_join, measured


def filter_by_folder(files_df: DataFrame, folder: str) -> DataFrame:
    return files_df.filter(col("path").startswith(folder))


def _place() -> Column:
    return struct("path", "line_no")


def parse_transcripts(lines_df: DataFrame) -> DataFrame:
    """Split each line at the first space into `recording_id` and `text`, setting `problem` for invalid lines."""
    parts = col("pieces")
    is_valid = array_size(parts) == 2
    return lines_df.withColumn("pieces", split(text.strip("line"), " ", 2)).select(
        "path",
        "line_no",
        "line",
        when(is_valid, parts[0]).alias("recording_id"),
        get(parts, 1).alias("text"),
        when(parts[0] == "", "blank").when(~is_valid, "malformed").alias("problem"),
    )


def get_latest_transcripts(parsed_df: DataFrame) -> DataFrame:
    """Return the `text` and `place` (path and line number) of each recording's last transcript line."""
    valid_df = parsed_df.filter(col("recording_id").isNotNull())
    return valid_df.groupBy("recording_id").agg(
        max_by("text", _place()).alias("text"), F.max(_place()).alias("place")
    )


def recording_id(path: Column | str) -> Column:
    return paths.strip_suffix(paths.base_name(path), ".wav")


def with_transcripts(recordings_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add `transcription` (empty if missing) and its lowercase form to recordings identified by `path`."""
    transcripts_df = get_latest_transcripts(parsed_df).select(
        "recording_id", col("text").alias("transcription")
    )
    keyed_df = recordings_df.withColumn("recording_id", recording_id("path"))
    return (
        lookup_join(keyed_df, transcripts_df, ["recording_id"], spread_by="path")
        .withColumn("transcription", coalesce("transcription", lit("")))
        .withColumn("transcription_normalised", lower("transcription"))
        .drop("recording_id")
    )


def audit_transcripts(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Assign each line a `status`: blank, malformed, overridden (by a later line), used or unmatched."""
    parsed_df = parse_transcripts(lines_df)
    recordings_df = files_df.filter(col("path").endswith(".wav")).select(
        recording_id("path").alias("recording_id")
    )
    recordings_df = recordings_df.distinct().withColumn("recorded", lit(True))
    latest_df = (
        get_latest_transcripts(parsed_df)
        .drop("text")
        .join(recordings_df, "recording_id", "left")
    )
    status = when(_place() != col("place"), "overridden").when(col("recorded"), "used")
    return lookup_join(
        parsed_df, latest_df, ["recording_id"], spread_by=_place()
    ).select(
        "path",
        "line_no",
        "recording_id",
        "text",
        coalesce("problem", status, lit("unmatched")).alias("status"),
    )


def parse_manifests(
    lines_df: DataFrame, audio_column: str | None = None, text_column: str | None = None
) -> DataFrame:
    """Parse CSV records into `audio_path` and `transcript`, flagging those with a `problem` as `rejected`.

    `problem` is 'broken_quoting' or 'surplus_fields'. `lines_df` holds single lines, or records with a `record_no`
    from `sources.records`. If no column names are given, records are assumed to consist of these two fields.
    Otherwise, the field positions are resolved from each file's header, which may have any number of fields.
    """
    fields = csv.fields("line")
    record_no_columns = ["record_no"] if "record_no" in lines_df.columns else []
    is_header = col("record_no") == 0 if record_no_columns else col("line_no") <= 1
    records_df = lines_df.filter(~is_header & (col("line") != ""))
    if audio_column or text_column:
        header_names = {
            "audio_at": audio_column or "audio",
            "text_at": text_column or "transcript",
        }
        field_indexes = (
            (array_position(fields, name) - 1).cast("int").alias(alias)
            for alias, name in header_names.items()
        )
        headers = measured(
            lines_df.filter(is_header).select(
                "path", size(fields).alias("n_fields"), *field_indexes
            )
        )
        if invalid_header := headers.rows.filter("audio_at < 0 OR text_at < 0").first():
            raise ValueError(
                f"The manifest {invalid_header.path} needs the columns {list(header_names.values())}"
            )
        records_df = lookup_join(
            records_df, headers, ["path"], "inner", spread_by="line_no"
        )
    else:
        records_df = records_df.withColumns(
            {"n_fields": lit(2), "audio_at": lit(0), "text_at": lit(1)}
        )
    has_extra_fields = size("fields") > col("n_fields")
    problem = when(~csv.well_quoted("line"), "broken_quoting").when(
        has_extra_fields, "surplus_fields"
    )
    parsed_df = records_df.withColumn("fields", fields).select(
        col("path").alias("manifest"),
        *record_no_columns,
        "line_no",
        "line",
        get("fields", "audio_at").alias("audio_path"),
        get("fields", "text_at").alias("transcript"),
        problem.alias("problem"),
    )
    return parsed_df.withColumn("rejected", isnotnull("problem"))


@dataclass(frozen=True)
class RosterFormat:
    """Format of a delimited speaker list whose first two fields are the speaker ID and a gender code."""

    separator: str
    n_fields: int
    padded: bool
    bad_lines_expected: bool


PIPE_DELIMITED_ROSTER = RosterFormat("|", 5, padded=True, bad_lines_expected=True)
TAB_DELIMITED_ROSTER = RosterFormat("\t", 4, padded=False, bad_lines_expected=False)


def parse_roster(lines_df: DataFrame, roster_format: RosterFormat) -> DataFrame:
    """Parse `speaker` and `gender` from every line after the header. `speaker` is null for skipped lines.

    Fields are read by position because roster headers do not reliably line up with them.
    """
    fields = split("line", re.escape(roster_format.separator))
    speaker, gender_code = (
        trim(get(fields, i)) if roster_format.padded else get(fields, i) for i in (0, 1)
    )
    return lines_df.filter(col("line_no") > 1).withColumns(
        {
            "speaker": when(
                array_size(fields) <= roster_format.n_fields,
                text.normalize_integer_string(speaker),
            ),
            "gender": when(gender_code == "M", "male").otherwise("female"),
        }
    )


def with_gender(df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Set `gender` from each speaker's last roster line, comparing speaker IDs as integers."""
    valid_roster_df = roster_df.filter(col("speaker").isNotNull())
    genders_df = valid_roster_df.groupBy(col("speaker").alias("_speaker")).agg(
        max_by("gender", _place()).alias("gender")
    )
    keyed_df = df.drop("gender").withColumn(
        "_speaker", text.normalize_integer_string(col("speaker_id"))
    )
    return lookup_join(
        keyed_df, genders_df, ["_speaker"], spread_by=row_digest(keyed_df.drop("audio"))
    ).drop("_speaker")


def parse_bad_sample_ids(lines_df: DataFrame, marker: str = "bad_sample") -> DataFrame:
    """Return the distinct `sample_id`s listed in files whose name contains `marker`."""
    sample_id = substring_index(paths.base_name(text.strip("line")), ".", 1)
    return (
        lines_df.filter(paths.base_name("path").contains(marker))
        .select(sample_id.alias("sample_id"))
        .distinct()
    )
