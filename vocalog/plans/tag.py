"""Jobs that fit bins and map measures to keywords. Bin edges are saved as `edges.json` in the run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from vocalog import vocabulary
from vocalog.functions.bins import label
from vocalog.functions.numbers import present
from vocalog.measures import ROW_COLUMNS, SPEAKING_RATE, Measure, BinningScheme
from vocalog.operators import quantiles, refinement, tagging
from vocalog.operators.columns import UnionSource, unpivot_entries, union_sources
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.layout import rebalance_if_scattered
from vocalog.session import create_small_dataframe
from vocalog.sources.datasets import with_row_id
from vocalog.sources.outputs import (
    list_complete_runs,
    get_latest_run,
    new_run,
    read_runs,
)

EDGES_FILE = "edges.json"
# Preserves the numeric speaking rate for retagging, since tagging overwrites it with a keyword.
NUMERIC_RATE_COLUMN = "phonemes_per_second"
_POSITION_COLUMNS = ("corpus", "shard", "row_no")

Splits = str | Sequence[str] | None


def tag_table(
    rows: DataFrame,
    scheme: BinningScheme,
    output: str,
    by: Sequence[str] = ("shard",),
    leading_split: Splits = None,
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Tag rows with shared bins, fitting only those missing from the scheme, and write them partitioned by `by`."""
    tagged, scheme = tagging.fit_and_tag(rows, scheme, leading_split)
    with new_run(rows.sparkSession, output) as run:
        run.write(
            rebalance_if_scattered(tagged, by) if "shard" in by else tagged, by=by
        )
        run.write_json(EDGES_FILE, scheme.edges)
        for name, report in (reports or {}).items():
            run.write_report(name, report)
    return tagged


def unite(corpora: Sequence[DataFrame], id_column: str = "utt_id") -> DataFrame:
    """Union the corpora, with each one's index as `_input`. If any lacks `id_column`, all rows get new ids in order."""
    combined = union_sources(
        [UnionSource(index, rows) for index, rows in enumerate(corpora)], "_input"
    )
    if all(id_column in rows.columns for rows in corpora):
        return combined
    return with_row_id(combined.drop(id_column), id_column, ["_input"])


def tag_corpora(
    corpora: Sequence[DataFrame],
    outputs: Sequence[str],
    scheme: BinningScheme,
    leading_split: Splits = None,
) -> list[DataFrame]:
    """Fit shared bins across corpora and write each tagged corpus to its own output, partitioned by split."""
    if len(corpora) != len(outputs):
        raise ValueError(
            f"{len(corpora)} corpora need as many outputs, got {len(outputs)}"
        )
    if len(set(outputs)) != len(outputs):
        raise ValueError("Every corpus needs an output of its own")
    tagged, scheme = tagging.fit_and_tag(unite(corpora), scheme, leading_split)
    results = []
    for index, (corpus, output) in enumerate(zip(corpora, outputs)):
        output_columns = dict.fromkeys(corpus.columns + scheme.label_columns)
        results.append(
            tagged.filter(col("_input") == index).select(
                *(f"`{column}`" for column in output_columns)
            )
        )
        with new_run(corpus.sparkSession, output) as run:
            run.write(results[-1], by=["split"])
            run.write_json(EDGES_FILE, scheme.edges)
    return results


def tag_each_shard(rows: DataFrame, scheme: BinningScheme, output: str) -> DataFrame:
    """Tag rows with per-shard bins in a single job. All bin edges are saved in the run's `edges` table."""
    tagged, edges = tagging.tag_groups(rows, scheme)
    with new_run(rows.sparkSession, output) as run:
        run.write(rebalance_if_scattered(tagged, ["shard"]), by=["shard"])
        run.write(edges, name="edges")
    return tagged


def fit_edges(
    rows: DataFrame, scheme: BinningScheme, output: str, leading_split: Splits = None
) -> DataFrame:
    """Fit and save all bin edges without tagging. Returns one row per feature and edge."""
    if scheme.edges:
        raise ValueError("Saved edges were passed, so there is nothing to fit")
    fit = tagging.fit_scheme(rows, scheme, leading_split)
    with new_run(rows.sparkSession, output) as run:
        run.write_json(EDGES_FILE, fit.scheme.edges)
    edge_rows = [
        (feature, edge_no, edge, fit.n_kept[feature])
        for feature, edges in fit.scheme.edges.items()
        for edge_no, edge in enumerate(edges)
    ]
    return create_small_dataframe(
        rows.sparkSession,
        "feature string, edge_no int, edge double, n_kept bigint",
        edge_rows,
    )


def fit_uneven_edges(
    rows: DataFrame,
    n_bins: Mapping[Measure, int],
    output: str,
    leading_split: Splits = None,
) -> DataFrame:
    """Fit and save bins that follow each measure's distribution. Returns one row per measure and bin."""
    fits = refinement.fit_centroids(
        tagging.filter_fit_splits(rows, leading_split),
        {m.column: n for m, n in n_bins.items()},
    )
    with new_run(rows.sparkSession, output) as run:
        run.write_json(
            EDGES_FILE,
            {m.edges_key: fits[m.column].edges for m in n_bins if m.column in fits},
        )
    bin_rows = [
        (column, bin_no, *bin_stats)
        for column, fit in fits.items()
        for bin_no, bin_stats in enumerate(zip(fit.centres, fit.edges[1:], fit.counts))
    ]
    schema = (
        "measure string, bin_no int, centre double, upper_edge double, n_values bigint"
    )
    return create_small_dataframe(rows.sparkSession, schema, bin_rows)


def add_and_retag(new_rows: DataFrame, scheme: BinningScheme, table: str) -> DataFrame:
    """Append rows to a tagged table, refit the bins on the whole table, and update the keywords.

    Returns the label changes for existing rows: their key columns, `measure`, `old_label` and `new_label`.
    A row is skipped as a duplicate, and reported in `skipped_rows`, only if an existing row has the same corpus,
    shard, row number and measures. The table keeps every measure's numeric value, so retagging is a projection and
    needs no join. Pitch is excluded because it is a speaker-level measure.
    """
    spark, scheme = new_rows.sparkSession, scheme.without_pitch()
    to_append = new_rows.withColumn(NUMERIC_RATE_COLUMN, col(SPEAKING_RATE.column))
    old_labels = {
        f"_old_{m.label_column}": col(m.label_column) for m in scheme.measures
    }
    if previous_run := get_latest_run(spark, table):
        existing = (
            previous_run.read()
            .withColumns(old_labels)
            .withColumn(SPEAKING_RATE.column, col(NUMERIC_RATE_COLUMN))
        )
        dedup_key = struct(
            *_POSITION_COLUMNS, *(m.column for m in scheme.measures)
        ).alias("_identity")
        incoming = to_append.select("*", dedup_key)
        duplicate_keys = measured(
            existing.select(dedup_key)
            .join(incoming, "_identity", "left_semi")
            .distinct()
        )
        to_append = lookup_join(
            incoming, duplicate_keys, ["_identity"], "left_anti", spread_by=None
        ).drop("_identity")
        skipped = duplicate_keys.rows.select("_identity.*")
    else:
        skipped = to_append.limit(0)
        existing = skipped.withColumns(
            {name: lit(None).cast("string") for name in old_labels}
        )
    tagged, scheme = tagging.fit_and_tag(
        existing.drop(*old_labels).unionByName(to_append, allowMissingColumns=True),
        scheme,
    )
    with new_run(spark, table) as run:
        run.write(tagged, by=["split"])
        run.write_json(EDGES_FILE, scheme.edges)
        run.write_report("skipped_rows", skipped.select(*_POSITION_COLUMNS))
    entries = {
        m.column: {
            "old_label": col(f"_old_{m.label_column}"),
            "new_label": tagging.keyword(m, scheme),
        }
        for m in scheme.measures
    }
    key_columns = [
        name for name in ("utt_id", *_POSITION_COLUMNS) if name in existing.columns
    ]
    return unpivot_entries(existing, key_columns, "measure", entries).filter(
        col("old_label") != col("new_label")
    )


def label_rate_approximately(rows: DataFrame, output: str) -> DataFrame:
    """Add `label`, one of seven speaking rate classes based on approximate quantiles, and save the bin edges."""
    edges = quantiles.approximate_quantile_edges(
        rows, SPEAKING_RATE.column, len(vocabulary.RATE_CLASSES)
    )
    with new_run(rows.sparkSession, output) as run:
        run.write_json(EDGES_FILE, {SPEAKING_RATE.edges_key: edges})
    return rows.withColumn(
        "label", label(present(SPEAKING_RATE.column), edges, vocabulary.RATE_CLASSES)
    )


def update_quantile_summaries(
    rows: DataFrame, table: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Save quantile sketches for new shards, then estimate each corpus's quantiles from all stored sketches."""
    spark = rows.sparkSession
    previous_runs = list_complete_runs(spark, table)
    if previous_runs:
        processed_shards = read_runs(previous_runs).select("corpus", "shard").distinct()
        rows = lookup_join(
            rows, processed_shards, ["corpus", "shard"], "left_anti", spread_by="row_no"
        )
    with new_run(spark, table) as run:
        run.write(
            quantiles.build_quantile_sketches(rows, ROW_COLUMNS, ["corpus", "shard"])
        )
    return quantiles.quantiles_from_sketches(
        read_runs([*previous_runs, run]), ["corpus"], percentiles
    )
