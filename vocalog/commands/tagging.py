"""Commands that bin metrics into keyword labels.

`labels` and `edges` are JSON files or the built-in presets 'v1' and 'v2'. `tolerances` and `lower_bounds` map
label columns to numbers, e.g. '{"noise": 3, "pitch": 1.5}'. `new_names` renames input columns.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from vocalog.commands.inputs import load_listing, load_scheme
from vocalog.plans import annotate
from vocalog.plans import tag as plans
from vocalog.sources.datasets import read_dataset


def tag(
    spark: SparkSession,
    sources: Sequence[str],
    outputs: Sequence[str],
    labels: str = "v1",
    edges: str | None = None,
    leading_split: str | None = None,
    pitch: bool = True,
    quality: bool = True,
    tolerances: dict[str, float | None] | None = None,
    lower_bounds: dict[str, float] | None = None,
    new_names: dict[str, str] | None = None,
) -> None:
    """Tag multiple corpora using shared bins and write each to its own output, by split."""
    scheme = load_scheme(spark, labels, edges, pitch, quality, tolerances, lower_bounds)
    corpora = [read_dataset(spark, source, new_names=new_names) for source in sources]
    plans.tag_corpora(corpora, outputs, scheme, leading_split)


def tag_shards(
    spark: SparkSession,
    source: str,
    output: str,
    labels: str = "v1",
    edges: str | None = None,
    pitch: bool = True,
    quality: bool = True,
    tolerances: dict[str, float | None] | None = None,
    lower_bounds: dict[str, float] | None = None,
    new_names: dict[str, str] | None = None,
) -> None:
    """Tag a directory of shards using saved bin edges, or fit bins per shard if `edges` is not given."""
    scheme = load_scheme(spark, labels, edges, pitch, quality, tolerances, lower_bounds)
    tag_fn = plans.tag_table if edges else plans.tag_each_shard
    tag_fn(read_dataset(spark, source, "utt_id", new_names=new_names), scheme, output)


def fit_edges(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    labels: str = "v1",
    edges: str | None = None,
    leading_split: str | None = None,
    pitch: bool = True,
    quality: bool = True,
    tolerances: dict[str, float | None] | None = None,
    lower_bounds: dict[str, float] | None = None,
    new_names: dict[str, str] | None = None,
) -> None:
    """Fit and save bin edges across multiple corpora without tagging. Passing saved `edges` is an error."""
    scheme = load_scheme(spark, labels, edges, pitch, quality, tolerances, lower_bounds)
    corpora = [read_dataset(spark, source, new_names=new_names) for source in sources]
    plans.fit_edges(plans.unite(corpora), scheme, output, leading_split)


def retag(
    spark: SparkSession,
    source: str,
    table: str,
    labels: str = "v1",
    quality: bool = True,
) -> None:
    """Add new shards to a tagged table, refit its bins, and show the number of changed labels per metric."""
    changes = plans.add_and_retag(
        read_dataset(spark, source), load_scheme(spark, labels, quality=quality), table
    )
    changes.groupBy("measure").count().show()


def relabel_word_rate(spark: SparkSession, folder: str, audio_folder: str) -> None:
    """Relabel the speaking rate in a working directory's shards using the words per second of their audio files."""
    annotate.relabel_word_rate(spark, folder, load_listing(spark, audio_folder))
