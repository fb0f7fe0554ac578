"""Commands that generate descriptions for tagged corpora. `labels` is the label set used to tag the corpus."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from vocalog.commands.inputs import (
    ROSTER_FORMATS,
    MetricOptions,
    GeneratorOptions,
    load_listing,
    load_scheme,
    load_templates,
)
from vocalog.operators.prompts import PromptSettings
from vocalog.operators.ranking import limit_per_group
from vocalog.operators.side_files import parse_roster
from vocalog.plans import describe as plans
from vocalog.plans import recipes
from vocalog.plans.tag import unite
from vocalog.sources import filesystem
from vocalog.sources.datasets import read_dataset
from vocalog.sources.files import read_checkpoint_files, read_lines


def describe(
    spark: SparkSession,
    source: str,
    output: str,
    texts: GeneratorOptions = GeneratorOptions(),
    labels: str = "v2",
    templates: str | None = None,
    legacy: bool = False,
    single_speaker: bool = False,
    speaker_name: str | None = None,
    speaker_names: str | None = None,
    speaker_column: str = "speaker_id",
    accent_column: str | None = None,
    splits: str | None = None,
    max_rows: int | None = None,
    overwrite: bool = False,
) -> None:
    """Generate a description for each tagged row. A restarted job resumes where the last run stopped.

    Use `splits` (e.g. 'train+dev') and `max_rows` (per split) to limit the input for a trial run.
    """
    prompt_settings = PromptSettings(
        legacy=legacy,
        templates=load_templates(spark, templates),
        single_speaker=single_speaker,
        speaker_name=speaker_name,
        speaker_names=(
            filesystem.read_json(spark, speaker_names) if speaker_names else None
        ),
        speaker_column=speaker_column,
        accent_column=accent_column,
    )
    writer = texts.writer()
    df = read_dataset(spark, source, "utt_id", splits)
    if max_rows is not None:
        df = limit_per_group(df, ["split"], ["utt_id"], max_rows).drop("position")
    plans.describe_corpus(
        df,
        prompt_settings,
        output,
        writer,
        overwrite=overwrite,
        **_build_description_kwargs(spark, labels, texts)
    )


def describe_speakers(
    spark: SparkSession,
    source: str,
    output: str,
    texts: GeneratorOptions = GeneratorOptions(),
    labels: str = "v2",
    templates: str | None = None,
    legacy: bool = False,
    overwrite: bool = False,
) -> None:
    """Generate descriptions for `<number>_<name>` shards using each speaker's name, with one directory per speaker."""
    df = read_dataset(spark, source, "utt_id")
    prompt_settings = PromptSettings(legacy, load_templates(spark, templates))
    options = _build_description_kwargs(spark, labels, texts)
    plans.describe_speaker_shards(
        df, prompt_settings, output, texts.writer(), overwrite=overwrite, **options
    )


def describe_voice(
    spark: SparkSession,
    source: str,
    speaker_name: str,
    output: str,
    measures: MetricOptions,
    texts: GeneratorOptions = GeneratorOptions(),
    text_column: str = "text",
    labels: str = "v2",
    edges: str = "v2",
    templates: str | None = None,
) -> None:
    """Export, annotate, clean, tag and describe the raw clips of a single named speaker."""
    clips_df = read_dataset(spark, source, "clip_id")
    annotation_inputs = measures.load(spark, source, text_column)
    scheme = load_scheme(spark, labels, edges)
    prompt_settings = PromptSettings(
        templates=load_templates(spark, templates),
        single_speaker=True,
        speaker_name=speaker_name,
    )
    recipes.describe_voice(
        clips_df,
        annotation_inputs,
        scheme,
        prompt_settings,
        output,
        texts.writer(),
        bool(texts.per_row),
    )


def describe_corpora(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    measures: MetricOptions,
    texts: GeneratorOptions = GeneratorOptions(),
    rosters: str | None = None,
    roster_layout: Literal["piped", "tabbed"] = "piped",
    text_column: str = "text",
    id_column: str = "sample_id",
    speaker_column: str = "speaker_id",
    speaker_names: str | None = None,
    labels: str = "v2",
    leading_split: str = "train",
    templates: str | None = None,
) -> None:
    """Run the full pipeline on raw multi-speaker corpora with shared bins, writing descriptions and audio.

    Gender is read from `rosters` if provided, otherwise from the corpora's gender column.
    """
    clips_df = unite(
        [read_dataset(spark, source) for source in sources], "clip_id"
    ).drop("_input")
    roster_df = (
        parse_roster(read_lines(spark, rosters), ROSTER_FORMATS[roster_layout])
        if rosters
        else None
    )
    prompt_settings = PromptSettings(
        templates=load_templates(spark, templates),
        speaker_names=(
            filesystem.read_json(spark, speaker_names) if speaker_names else None
        ),
        speaker_column=speaker_column,
    )
    annotation_inputs = measures.load(spark, sources[0], text_column)
    scheme = load_scheme(spark, labels)
    options = {
        "per_row": bool(texts.per_row),
        "leading_split": leading_split,
        "id_column": id_column,
    }
    recipes.describe_corpora(
        clips_df,
        roster_df,
        annotation_inputs,
        scheme,
        prompt_settings,
        output,
        texts.writer(),
        **options
    )


def describe_speaker_folder(
    spark: SparkSession,
    source: str,
    audio_folder: str,
    output: str,
    texts: GeneratorOptions = GeneratorOptions(),
    labels: str = "v2",
    edges: str = "v2",
    templates: str | None = None,
) -> None:
    """Clean, tag, relabel by word rate and describe annotated single-speaker shards. `per_row` defaults to true."""
    df = read_dataset(spark, source, "utt_id")
    listing_df = load_listing(spark, audio_folder)
    scheme = load_scheme(spark, labels, edges)
    prompt_settings = PromptSettings(templates=load_templates(spark, templates))
    recipes.describe_speaker_folder(
        df,
        listing_df,
        scheme,
        prompt_settings,
        output,
        texts.writer(),
        texts.per_row is not False,
    )


def write_prompts(
    spark: SparkSession,
    source: str,
    output: str,
    templates: str | None = None,
    legacy: bool = False,
    speaker_names: str | None = None,
    speaker_column: str = "speaker_id",
    accent_column: str | None = None,
) -> None:
    """Write each tagged row's prompt in chat format for external batch inference."""
    names_by_speaker = (
        filesystem.read_json(spark, speaker_names) if speaker_names else None
    )
    column_kwargs = {"speaker_column": speaker_column, "accent_column": accent_column}
    prompt_settings = PromptSettings(
        legacy,
        load_templates(spark, templates),
        speaker_names=names_by_speaker,
        **column_kwargs
    )
    plans.write_prompts(read_dataset(spark, source, "utt_id"), prompt_settings, output)


def collect_answers(spark: SparkSession, source: str, log: str, output: str) -> None:
    """Join responses from a request log to the source rows and report the rows that failed."""
    plans.collect_answers(
        read_dataset(spark, source, "utt_id"), spark.read.parquet(log), output
    )


def resume(
    spark: SparkSession,
    source: str,
    checkpoints: str,
    output: str,
    texts: GeneratorOptions = GeneratorOptions(),
    labels: str = "v2",
    templates: str | None = None,
    legacy: bool = False,
    status: bool = False,
) -> None:
    """Resume runs from `<shard>/checkpoint-<step>.json` files, generating only the missing descriptions.

    With `status`, show the progress of incomplete shards without generating anything.
    """
    df = read_dataset(spark, source, "utt_id")
    checkpoints_df = read_checkpoint_files(spark, checkpoints)
    prompt_settings = PromptSettings(
        legacy, load_templates(spark, templates), stand_in="unknown"
    )
    job = plans.saved_steps if status else plans.resume_descriptions
    result = job(
        df,
        checkpoints_df,
        prompt_settings,
        output,
        texts.writer(),
        **_build_description_kwargs(spark, labels, texts)
    )
    if status:
        result.filter("n_texts < n_rows").orderBy("shard").show(truncate=False)


def _build_description_kwargs(
    spark: SparkSession, labels: str, texts: GeneratorOptions
) -> dict:
    return {
        "scheme": load_scheme(spark, labels),
        "vary_by": "utt_id" if texts.per_row else None,
    }
