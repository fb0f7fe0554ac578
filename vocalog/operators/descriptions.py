"""Generation of natural-language descriptions for tagged rows."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from vocalog.functions.literals import nested_literal
from vocalog.measures import BinningScheme
from vocalog.operators.captions import RuleBasedWriter
from vocalog.operators.generation import (
    GenerationConfig,
    generate,
    read_saved_responses,
)
from vocalog.operators.joins import lookup_join
from vocalog.operators.prompts import (
    DEFAULT_TEMPLATES,
    PromptSettings,
    build_chat_messages,
    filter_with_keywords,
    render_prompt,
    verdict,
    with_keywords,
)

DescriptionWriter = RuleBasedWriter | GenerationConfig


def describe(
    tagged_df: DataFrame,
    prompts: PromptSettings,
    writer: DescriptionWriter,
    progress_dir: str,
    scheme: BinningScheme = BinningScheme(),
    *,
    vary_by: str | None = None,
    saved_by: Sequence[str] = ("split",),
    only_where: Column | None = None,
    only_saved: bool = False,
) -> DataFrame:
    """Add `text_description`, which is null for rows that have no prompt or do not match `only_where`.

    A corpus has far fewer distinct prompts than rows, so prompts are deduplicated within each `saved_by` group and the
    response is shared. To sample a separate response for every row instead, pass the row id column as `vary_by`.
    Responses saved in `progress_dir` are reused while the prompt and generator are unchanged; with `only_saved`,
    no new requests are sent.
    """
    df = with_keywords(tagged_df.drop("text_description"), prompts)
    if only_where is not None:
        df = df.withColumn("keywords", when(only_where, col("keywords")))
    keywords = {
        name: col("keywords")[name] for name in df.schema["keywords"].dataType.names
    }
    if {"sdr_noise", "reverberation"} <= set(keywords):
        keywords["verdict"] = verdict(
            scheme, keywords["sdr_noise"], keywords["reverberation"]
        )
    if isinstance(writer, RuleBasedWriter):
        description = when(isnotnull("keywords"), writer.caption(keywords, vary_by))
        return df.withColumn("text_description", description).drop(
            "template", "keywords"
        )

    saved_by = [name for name in saved_by if name in df.columns]
    key_columns = [*saved_by, *filter(None, [vary_by]), "template", "keywords"]
    request_key = _request_key(key_columns, prompts, writer)
    prompt_inputs = filter_with_keywords(df).select(*key_columns)
    requests = (prompt_inputs if vary_by else prompt_inputs.distinct()).select(
        *saved_by,
        request_key.alias("request_key"),
        build_chat_messages(render_prompt(prompts)).alias("messages"),
        struct(*(value.alias(name) for name, value in keywords.items())).alias(
            "keywords"
        ),
    )
    if not only_saved:
        generate(requests, writer, progress_dir, saved_by)
    responses = read_saved_responses(df.sparkSession, progress_dir)
    row_key = next(
        (
            name
            for name in (vary_by, "utt_id", "clip_id", "row_no")
            if name in df.columns
        ),
        None,
    )
    keyed_df = df.withColumn("request_key", request_key).drop("template", "keywords")
    return lookup_join(keyed_df, responses, ["request_key"], spread_by=row_key).drop(
        "request_key"
    )


def _request_key(
    key_columns: Sequence[str], prompts: PromptSettings, config: GenerationConfig
) -> Column:
    """Hash the compact key columns with the template's digest, to avoid rendering the full prompt for every row."""
    digests = {
        name: hashlib.sha256(
            repr((prompts.text_of(name), prompts.stand_in, config.identity)).encode()
        ).hexdigest()
        for name in DEFAULT_TEMPLATES
    }
    template_digest = nested_literal(digests, "map<string, string>")[col("template")]
    return when(
        isnotnull("keywords"),
        unhex(sha2(concat(template_digest, to_json(struct(*key_columns))), 256)),
    )
