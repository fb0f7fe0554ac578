"""Select a prompt template for each tagged row and render it with the row's keywords."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from vocalog import vocabulary
from vocalog.measures import DISTORTION, REVERBERATION, BinningScheme
from vocalog.operators.columns import require_columns
from vocalog.operators.speakers import with_speaker_name

PLACEHOLDERS = ("speaker_name", "gender", "accent", *BinningScheme().label_columns)
_PLACEHOLDER_PATTERN = re.compile(rf"\[({'|'.join(PLACEHOLDERS)})\]")

_TASK_SECTION = "Write one short, fluent caption for a speech recording, using only the facts below.\n"
_VOICE_SECTION = "Voice: [gender], [pitch].\n"
_NAME_SECTION = "The speaker is called [speaker_name]; use that name.\n"
_DELIVERY_SECTION = "Delivery: [speaking_rate], [speech_monotony].\n"
_LEGACY_ACOUSTICS_SECTION = "Room: [reverberation]. Background: [noise].\nCaption:"
_NEW_ACOUSTICS_SECTION = (
    "Room: [reverberation]. Background: [sdr_noise].\n"
    f"A very noisy background in a very distant-sounding room makes a {vocabulary.POOR_QUALITY_LABEL}, and a very clear one "
    f"in a very close-sounding room a {vocabulary.GOOD_QUALITY_LABEL}. Say so in these two cases, and in no other.\nCaption:"
)
DEFAULT_TEMPLATES = {
    "prompt_legacy.txt": _TASK_SECTION
    + _VOICE_SECTION
    + _DELIVERY_SECTION
    + _LEGACY_ACOUSTICS_SECTION,
    "prompt_legacy_named.txt": _TASK_SECTION
    + _NAME_SECTION
    + _DELIVERY_SECTION
    + _LEGACY_ACOUSTICS_SECTION,
    "prompt_new.txt": _TASK_SECTION
    + _VOICE_SECTION
    + _DELIVERY_SECTION
    + _NEW_ACOUSTICS_SECTION,
    "prompt_new_accent.txt": _TASK_SECTION
    + _VOICE_SECTION
    + "Accent: [accent].\n"
    + _DELIVERY_SECTION
    + _NEW_ACOUSTICS_SECTION,
    "prompt_new_named.txt": _TASK_SECTION
    + _NAME_SECTION
    + _DELIVERY_SECTION
    + _NEW_ACOUSTICS_SECTION,
}

# Annotation columns from which each prompt mode's keywords are derived.
_COMMON_INPUTS = ("c50", "speaking_rate", "utterance_pitch_std")
_MULTI_SPEAKER_INPUTS = ("gender", "speaker_id", "utterance_pitch_mean")
MODE_INPUTS = {
    "legacy": (*_COMMON_INPUTS, "snr", *_MULTI_SPEAKER_INPUTS),
    "legacy_single": (*_COMMON_INPUTS, "snr"),
    "new": (*_COMMON_INPUTS, "si_sdr", *_MULTI_SPEAKER_INPUTS),
    "new_single": (*_COMMON_INPUTS, "si_sdr"),
}


@dataclass(frozen=True)
class PromptSettings:
    """Settings for template selection and speaker name resolution.

    Speaker names come from at most one source: `speaker_name` for a `single_speaker` corpus, the `speaker_names`
    mapping keyed by `speaker_column`, or `name_column`. Rows with a name use the named template.
    Otherwise, non-legacy prompts include the accent if it is known and `accent_column` is set. Rows missing a
    required value get no prompt unless `stand_in` provides a fallback.
    """

    legacy: bool = False
    templates: Mapping[str, str] = field(default_factory=dict)
    single_speaker: bool = False
    speaker_name: str | None = None
    speaker_names: Mapping[str, str] | None = None
    name_column: str | None = None
    accent_column: str | None = None
    stand_in: str | None = None
    speaker_column: str = "speaker_id"

    def __post_init__(self) -> None:
        if self.single_speaker != (self.speaker_name is not None):
            raise ValueError("single_speaker and speaker_name must be given together")
        if (
            sum(
                source is not None
                for source in (self.speaker_name, self.speaker_names, self.name_column)
            )
            > 1
        ):
            raise ValueError(
                "Give only one of speaker_name, speaker_names and name_column"
            )

    def text_of(self, template: str) -> str:
        return self.templates.get(template, DEFAULT_TEMPLATES[template])

    def placeholders_of(self, template: str) -> set[str]:
        return set(_PLACEHOLDER_PATTERN.findall(self.text_of(template)))


def _template_conditions(settings: PromptSettings) -> dict[str, Column]:
    """Map each candidate template to its selection condition, in order of precedence."""
    prefix = "prompt_legacy" if settings.legacy else "prompt_new"
    if settings.single_speaker or settings.name_column:
        return {f"{prefix}_named.txt": lit(True)}
    conditions = {}
    if settings.speaker_names is not None:
        conditions[f"{prefix}_named.txt"] = isnotnull("_name")
    if settings.accent_column and not settings.legacy:
        conditions["prompt_new_accent.txt"] = (
            col(settings.accent_column) != vocabulary.UNKNOWN_ACCENT
        )
    return conditions | {f"{prefix}.txt": lit(True)}


def with_keywords(tagged_df: DataFrame, settings: PromptSettings) -> DataFrame:
    """Add `template` and `keywords`, a struct of the template's placeholder values.

    Unused fields are null. The whole struct is null if a required value is null and `stand_in` is not set.
    The two columns identify the prompt but are much smaller, so they serve as grouping and join keys.
    """
    conditions = _template_conditions(settings)
    templates_by_placeholder = {
        name: [t for t in conditions if name in settings.placeholders_of(t)]
        for name in PLACEHOLDERS
    }
    source_cols = {
        name: name for name, templates in templates_by_placeholder.items() if templates
    }
    if "accent" in source_cols:
        source_cols["accent"] = settings.accent_column or "accent"
    required_cols = [
        column for name, column in source_cols.items() if name != "speaker_name"
    ]
    source_cols["speaker_name"] = "_name"

    if settings.speaker_names is not None:
        require_columns(
            tagged_df, [*required_cols, settings.speaker_column], "The prompt"
        )
        named_df = with_speaker_name(
            tagged_df, settings.speaker_names, "_name", settings.speaker_column
        )
    else:
        require_columns(
            tagged_df,
            [*required_cols, *filter(None, [settings.name_column])],
            "The prompt",
        )
        name = (
            col(settings.name_column)
            if settings.name_column
            else lit(settings.speaker_name)
        )
        named_df = tagged_df.withColumn("_name", name.cast("string"))

    is_used = {
        name: col("template").isin(templates_by_placeholder[name])
        for name in source_cols
    }
    keyword_fields = [
        when(is_used[name], col(column).cast("string")).alias(name)
        for name, column in source_cols.items()
    ]
    has_required_values = reduce(
        and_,
        (~is_used[name] | isnotnull(column) for name, column in source_cols.items()),
    )
    return (
        named_df.withColumn(
            "template",
            coalesce(
                *(when(condition, name) for name, condition in conditions.items())
            ),
        )
        .withColumn(
            "keywords",
            when(
                has_required_values | (settings.stand_in is not None),
                struct(*keyword_fields),
            ),
        )
        .drop("_name")
    )


def filter_with_keywords(df: DataFrame) -> DataFrame:
    """Return the rows where `keywords` is not null.

    Catalyst would inline every keyword expression into a filter, making the generated method too large
    for the JVM to compile. Exploding a single-element or null array is equivalent and several times faster.
    """
    return df.withColumn(
        "keywords", explode(when(isnotnull("keywords"), array("keywords")))
    )


def render_prompt(settings: PromptSettings) -> Column:
    """Render `template` with `keywords` in a single pass, so placeholders inside values are never expanded."""

    def get_keyword_value(name: str) -> Column:
        return coalesce(f"keywords.{name}", lit(settings.stand_in))

    prompts = []
    for template in _template_conditions(settings):
        segments = _PLACEHOLDER_PATTERN.split(settings.text_of(template))
        rendered = concat(
            *(
                get_keyword_value(segment) if i % 2 else lit(segment)
                for i, segment in enumerate(segments)
            )
        )
        prompts.append(when(col("template") == template, rendered))
    return when(isnotnull("keywords"), coalesce(*prompts))


def with_prompts(tagged_df: DataFrame, settings: PromptSettings) -> DataFrame:
    """Add `template`, `keywords` and `prompt`. The prompt is null if a required value is null and has no fallback."""
    return with_keywords(tagged_df, settings).withColumn(
        "prompt", render_prompt(settings)
    )


def build_chat_messages(prompt: Column) -> Column:
    return array(struct(lit("user").alias("role"), prompt.alias("content")))


def verdict(scheme: BinningScheme, noise: Column, reverb: Column) -> Column:
    """Return an overall quality label if distortion and reverberation are both very poor or both in the best bin."""
    noise_labels = scheme.labels_of(DISTORTION)
    reverb_labels = scheme.labels_of(REVERBERATION)
    is_poor = (noise == noise_labels[1]) & (reverb == reverb_labels[0])
    is_good = (noise == noise_labels[-1]) & (reverb == reverb_labels[-1])
    return when(is_poor, vocabulary.POOR_QUALITY_LABEL).when(
        is_good, vocabulary.GOOD_QUALITY_LABEL
    )


def count_prompts(tagged_df: DataFrame, settings: PromptSettings) -> DataFrame:
    """Count rows and distinct speakers per prompt. Prompts are rendered only after rows are pre-aggregated."""
    speaker_counts_df = (
        filter_with_keywords(with_keywords(tagged_df, settings))
        .groupBy("template", "keywords", "speaker_id")
        .agg(count("*").alias("n_rows"), F.min("utt_id").alias("first_utt_id"))
    )
    return speaker_counts_df.groupBy(
        "template", render_prompt(settings).alias("prompt")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("speaker_id").alias("n_speakers"),
        F.min("first_utt_id").alias("first_utt_id"),
    )
