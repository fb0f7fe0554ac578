"""Readers for a tables directory, which holds one Parquet table per input type, named `<table>.parquet`."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vocalog.measures import BinningScheme
from vocalog.operators.prompts import DEFAULT_TEMPLATES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


@dataclass(frozen=True)
class SettingsFiles:
    """User-supplied job configuration: label sets, bin edges, speaker names and prompt templates."""

    contents: Mapping[str, str]

    def scheme(self, version: str, saved_edges: bool = True) -> BinningScheme:
        """Build the binning scheme for `version`. Pass `saved_edges=False` if the edges will be fitted instead."""
        labels = json.loads(self.contents[f"labels_{version}.json"])
        edges = (
            json.loads(self.contents[f"edges_{version}.json"]) if saved_edges else {}
        )
        return BinningScheme(labels=labels, edges=edges)

    @property
    def speaker_names(self) -> dict[str, str]:
        return json.loads(self.contents["speaker_names.json"])

    @property
    def templates(self) -> dict[str, str]:
        return {
            name: text
            for name, text in self.contents.items()
            if name.startswith("prompt_")
        }


def read_settings(
    spark: SparkSession, tables_dir: str, versions: Iterable[str] = ("v1", "v2")
) -> SettingsFiles:
    """Load speaker names, prompt templates, and the labels and edges for `versions` from the `config_files` table."""
    versioned_names = [
        f"{kind}_{version}.json" for version in versions for kind in ("labels", "edges")
    ]
    files_df = spark.read.schema("file_name string, content string").parquet(
        table_path(tables_dir, "config_files")
    )
    settings_df = files_df.filter(
        files_df["file_name"].isin(
            "speaker_names.json", *DEFAULT_TEMPLATES, *versioned_names
        )
    )
    return SettingsFiles(dict(settings_df.collect()))
