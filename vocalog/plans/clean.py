"""Jobs that filter out unusable rows and report what was dropped."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from vocalog.operators import cleaning
from vocalog.operators.layout import rebalance_if_scattered
from vocalog.operators.prompts import MODE_INPUTS
from vocalog.operators.side_files import parse_bad_sample_ids
from vocalog.operators.statistics import find_missing_columns
from vocalog.plans.strict import raise_on_violations
from vocalog.sources.outputs import new_run


def drop_incomplete(
    rows: DataFrame,
    output: str,
    columns: Sequence[str] = cleaning.NON_NULL_COLUMNS,
    by: str | None = "shard",
) -> DataFrame:
    """Drop rows with a missing value in any of `columns` and write the rest, partitioned by `by` unless it is None.

    Reports `missing_values` per shard and column, and the `dropped_rows` with their file names.
    """
    is_complete = cleaning.is_complete(rows, columns)
    id_columns = [
        name for name in ("shard", "row_no", "file_name") if name in rows.columns
    ]
    with new_run(rows.sparkSession, output) as run:
        if by is None:
            run.write(rows.filter(is_complete))
        else:
            run.write(rebalance_if_scattered(rows.filter(is_complete), [by]), by=[by])
        run.write_report(
            "missing_values", cleaning.count_missing_values(rows, columns, columns)
        )
        run.write_report("dropped_rows", rows.filter(~is_complete).select(*id_columns))
    return rows.filter(is_complete)


def list_orphans(
    rows: DataFrame,
    listing: DataFrame,
    output: str,
    columns: Sequence[str] = cleaning.NON_NULL_COLUMNS,
) -> DataFrame:
    """Write the audio files that no complete row names, and their totals as `summary.json`.

    Nothing is deleted. A skipped shard would make its files look unused, so the job refuses to run in
    a session that skips unreadable or missing files.
    """
    spark = rows.sparkSession
    for setting in (
        "spark.sql.files.ignoreCorruptFiles",
        "spark.sql.files.ignoreMissingFiles",
    ):
        if spark.conf.get(setting).lower() == "true":
            raise ValueError(f"Orphans cannot be told reliably while {setting} is on")
    with new_run(spark, output) as run:
        run.write(cleaning.find_orphan_files(rows, listing, columns))
        orphans = run.read()
        n_files, n_bytes = orphans.agg(count("*"), F.sum("size_bytes")).first()
        run.write_json("summary.json", {"n_files": n_files, "n_bytes": n_bytes or 0})
    return orphans


def remove_bad_samples(
    rows: DataFrame,
    bad_sample_lines: DataFrame,
    output: str,
    excluded_speakers: Collection[int] = cleaning.EXCLUDED_SPEAKERS,
) -> DataFrame:
    """Drop excluded speakers and listed bad samples, and write the corpus partitioned by split.

    Reports `row_counts` before and after each filter, and the number of distinct bad ids in `summary.json`.
    """
    bad_ids = parse_bad_sample_ids(bad_sample_lines)
    flagged_df = cleaning.with_exclusion_reason(rows, bad_ids, excluded_speakers)
    valid_df = flagged_df.filter(isnull("exclusion")).drop("exclusion")
    with new_run(rows.sparkSession, output) as run:
        run.write(valid_df, by=["split"])
        run.write_report("row_counts", cleaning.count_exclusions(flagged_df))
        run.write_json("summary.json", {"n_bad_ids": bad_ids.count()})
    return valid_df


def keep_clean(
    rows: DataFrame, output: str, minimums: Mapping[str, float]
) -> DataFrame:
    """Write the rows that meet all minimum thresholds, partitioned by corpus and split."""
    filtered_df = cleaning.filter_by_minimums(rows, minimums)
    with new_run(rows.sparkSession, output) as run:
        run.write(filtered_df, by=["corpus", "split"])
    return filtered_df


def check_prompt_inputs(
    rows: DataFrame, modes: Sequence[str] = tuple(MODE_INPUTS), strict: bool = False
) -> DataFrame:
    """Check each shard for the columns that the prompt modes require; `strict` raises if any are missing."""
    readiness_df = find_missing_columns(
        rows, {mode: MODE_INPUTS[mode] for mode in modes}
    )
    if strict:
        raise_on_violations(
            readiness_df.filter("NOT ready").drop("ready"), "Shards lack columns"
        )
    return readiness_df
