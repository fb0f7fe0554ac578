"""Option groups and input loaders shared across commands."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from vocalog import vocabulary
from vocalog.measures import BinningScheme
from vocalog.models.generators import create_endpoint_generation
from vocalog.operators import side_files
from vocalog.operators.acoustics import AcousticModels
from vocalog.operators.audio import AudioSource
from vocalog.operators.batching import BatchConfig, Model
from vocalog.operators.captions import RuleBasedWriter
from vocalog.operators.descriptions import DescriptionWriter
from vocalog.operators.generation import GenerationConfig, SamplingParams
from vocalog.operators.prompts import DEFAULT_TEMPLATES
from vocalog.plans.inventory import list_exported_audio
from vocalog.plans.recipes import AnnotationInputs
from vocalog.sources import files, filesystem

ROSTER_FORMATS = {
    "piped": side_files.PIPE_DELIMITED_ROSTER,
    "tabbed": side_files.TAB_DELIMITED_ROSTER,
}


@dataclass(frozen=True)
class GeneratorOptions:
    """Options for generating descriptions with fixed rules, a custom `generator`, or chat-completion `endpoints`.

    `generator` is the `module:name` import path of a `GenerationConfig` or its `load` function. Unless overridden by
    that config or these options, generation samples up to 256 tokens at temperature 0.6, uses a batch size of 32,
    and checkpoints every 500 batches or 1000 descriptions. With `per_row`, each row is sampled independently;
    otherwise, identical prompts share one description.
    """

    generator: str | None = None
    endpoints: Sequence[str] = ()
    model: str = "default"
    max_parallel_requests: int = 500
    temperature: float | None = None
    max_new_tokens: int | None = None
    batch_size: int | None = None
    save_every: int | None = None
    per_row: bool | None = None

    def writer(self) -> DescriptionWriter:
        if self.generator and self.endpoints:
            raise ValueError("Give either a generator or endpoints")
        if self.endpoints:
            config = create_endpoint_generation(
                self.endpoints, self.model, SamplingParams(), self.max_parallel_requests
            )
        elif self.generator:
            config = resolve_name(self.generator)
            config = (
                config
                if isinstance(config, GenerationConfig)
                else GenerationConfig(config, self.generator)
            )
        else:
            return RuleBasedWriter(**self._given("temperature"))
        sampling = replace(
            config.sampling, **self._given("temperature", "max_new_tokens")
        )
        return replace(
            config, sampling=sampling, **self._given("batch_size", "save_every")
        )

    def _given(self, *names: str) -> dict:
        return {
            name: value for name in names if (value := getattr(self, name)) is not None
        }


@dataclass(frozen=True)
class MetricOptions:
    """Measures come from Parquet tables of `tracks` and `segments`, or from your own models.

    A model is `module:name` of a `Model` or of its `load` function. Tasks take the `devices` in turn, and a batch
    holds up to `batch_samples` samples with its padding.
    """

    lexicon: str
    tracks: str | None = None
    segments: str | None = None
    pitch_model: str | None = None
    noise_model: str | None = None
    quality_model: str | None = None
    audio_store: str | None = None
    devices: Sequence[str] = BatchConfig.devices
    batch_samples: int = BatchConfig.max_samples

    def load(
        self, spark: SparkSession, source: str, text_column: str = "text"
    ) -> AnnotationInputs:
        lexicon_df, tracks_df, segments_df = load_tables(
            spark, self.lexicon, self.tracks, self.segments
        )
        models = (
            name and load_model(name)
            for name in (self.pitch_model, self.noise_model, self.quality_model)
        )
        batch_config = replace(
            AcousticModels.batching,
            devices=self.devices,
            max_samples=self.batch_samples,
        )
        audio_source = load_store(spark, self.audio_store, source)
        return AnnotationInputs(
            lexicon_df,
            audio_source,
            tracks_df,
            segments_df,
            AcousticModels(*models, batch_config),
            text_column,
        )


def load_model(import_path: str) -> Model:
    """Resolve `module:name` to a `Model`. A loader function is wrapped in a `Model` named after its import path."""
    resolved = resolve_name(import_path)
    return resolved if isinstance(resolved, Model) else Model(import_path, resolved)


def load_tables(spark: SparkSession, *paths: str | None) -> list[DataFrame | None]:
    return [spark.read.parquet(path) if path else None for path in paths]


def load_store(spark: SparkSession, path: str | None, source: str) -> AudioSource:
    """Load the audio source: a `.parquet` table of files or a directory. Defaults to the directory of `source`."""
    if path is None:
        source_path = filesystem.qualify_path(spark, source)
        return files.Folder.at(
            spark,
            (
                source_path.rsplit("/", 1)[0]
                if filesystem.is_file(spark, source)
                else source_path
            ),
        )
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else files.Folder.at(spark, path)
    )


def load_listing(spark: SparkSession, path: str) -> DataFrame:
    """List the exported audio files in a directory, or read the listing from a `.parquet` table."""
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else list_exported_audio(spark, path)
    )


def load_scheme(
    spark: SparkSession,
    labels: str,
    edges: str | None = None,
    pitch: bool = True,
    quality: bool = True,
    tolerances: dict[str, float | None] | None = None,
    lower_bounds: dict[str, float] | None = None,
) -> BinningScheme:
    """Load a binning scheme. `labels` and `edges` are JSON file paths or built-in preset names ('v1' or 'v2')."""
    scheme = BinningScheme(
        labels=vocabulary.LABEL_PRESETS.get(labels)
        or filesystem.read_json(spark, labels),
        edges=(
            (vocabulary.EDGE_PRESETS.get(edges) or filesystem.read_json(spark, edges))
            if edges
            else {}
        ),
    )
    scheme = scheme.with_tolerances(**tolerances or {}).with_lower_bounds(
        **lower_bounds or {}
    )
    scheme = scheme if pitch else scheme.without_pitch()
    return scheme if quality else scheme.without_quality()


def load_templates(spark: SparkSession, template_dir: str | None) -> dict[str, str]:
    """Read template overrides from a directory. Missing templates fall back to the built-in defaults."""
    if template_dir is None:
        return {}
    existing_names = [
        name
        for name in DEFAULT_TEMPLATES
        if filesystem.exists(spark, f"{template_dir}/{name}")
    ]
    if not existing_names:
        raise FileNotFoundError(
            f"{template_dir} holds none of the templates {list(DEFAULT_TEMPLATES)}"
        )
    return {
        name: filesystem.read_text(spark, f"{template_dir}/{name}")
        for name in existing_names
    }
