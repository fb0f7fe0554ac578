"""Commands that clean a corpus."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from vocalog.commands.inputs import load_listing
from vocalog.operators.cleaning import NON_NULL_COLUMNS, EXCLUDED_SPEAKERS
from vocalog.plans import clean
from vocalog.sources.datasets import read_dataset
from vocalog.sources.files import read_lines


def drop_incomplete(
    spark: SparkSession,
    source: str,
    output: str,
    columns: Sequence[str] = NON_NULL_COLUMNS,
) -> None:
    """Drop rows with a null or NaN in any of the given columns."""
    clean.drop_incomplete(read_dataset(spark, source), output, columns)


def list_orphans(
    spark: SparkSession,
    source: str,
    audio_folder: str,
    output: str,
    columns: Sequence[str] = NON_NULL_COLUMNS,
) -> None:
    """List exported WAV files that are not referenced by any complete row. Nothing is deleted."""
    clean.list_orphans(
        read_dataset(spark, source), load_listing(spark, audio_folder), output, columns
    )


def remove_bad_samples(
    spark: SparkSession,
    source: str,
    lists: str,
    output: str,
    excluded_speakers: Sequence[int] = EXCLUDED_SPEAKERS,
    new_names: dict[str, str] | None = None,
) -> None:
    """Remove excluded speakers and the samples listed in a directory's `*bad_sample*` files."""
    df = read_dataset(spark, source, "utt_id", new_names=new_names)
    clean.remove_bad_samples(df, read_lines(spark, lists), output, excluded_speakers)


def keep_clean(
    spark: SparkSession,
    source: str,
    output: str,
    min_snr: float = 50.0,
    min_c50: float = 55.0,
) -> None:
    """Filter out noisy or reverberant recordings using SNR and C50 thresholds."""
    clean.keep_clean(
        read_dataset(spark, source), output, {"snr": min_snr, "c50": min_c50}
    )
