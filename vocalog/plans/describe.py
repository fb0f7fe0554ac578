"""Jobs that build prompts and descriptions. Generation progress is saved in `<output>/progress`."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    when,
)

from vocalog.measures import BinningScheme
from vocalog.operators import checkpoints, request_log
from vocalog.operators.captions import RuleBasedWriter
from vocalog.operators.descriptions import DescriptionWriter, describe
from vocalog.operators.layout import rebalance_for_write, rebalance_if_scattered
from vocalog.operators.prompts import (
    PromptSettings,
    build_chat_messages,
    filter_with_keywords,
    render_prompt,
    with_prompts,
)
from vocalog.operators.shard_names import with_file_speaker
from vocalog.sources.outputs import new_run, get_progress_folder

ROWS_PER_STEP = 32


def write_prompts(tagged: DataFrame, prompts: PromptSettings, output: str) -> DataFrame:
    """Write each prompt as chat messages for external batch inference. Returns the rows with their prompts."""
    prompts_df = with_prompts(tagged, prompts)
    with new_run(tagged.sparkSession, output) as run:
        run.write(
            filter_with_keywords(prompts_df).select(
                "utt_id", build_chat_messages(render_prompt(prompts)).alias("messages")
            )
        )
    return prompts_df.drop("keywords")


def describe_corpus(
    tagged: DataFrame,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    *,
    scheme: BinningScheme = BinningScheme(),
    by: Sequence[str] = ("split",),
    vary_by: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the corpus with descriptions and return it. A restart resumes from saved progress unless `overwrite` is set."""
    spark = tagged.sparkSession
    described_df = describe(
        tagged,
        prompts,
        writer,
        get_progress_folder(spark, output, overwrite),
        scheme,
        vary_by=vary_by,
    )
    with new_run(spark, output) as run:
        run.write(
            rebalance_if_scattered(described_df, by) if "shard" in by else described_df,
            by=by,
        )
    return run.read()


def with_file_speaker_name(prompts: PromptSettings) -> PromptSettings:
    return replace(prompts, name_column="speaker_name")


def describe_speaker_shards(
    tagged: DataFrame,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    *,
    scheme: BinningScheme = BinningScheme(),
    name: Column | None = None,
    vary_by: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Generate descriptions for all `<number>_<name>` shards in one job, writing each to its own folder.

    The speaker name is parsed from the shard name unless `name` overrides it. Progress is saved per speaker.
    Shards that do not match the pattern are skipped and reported as `misnamed_shards`.
    """
    spark = tagged.sparkSession
    speaker_df = with_file_speaker(tagged, name)
    valid_df = speaker_df.filter(isnotnull("folder"))
    progress_folder = get_progress_folder(spark, output, overwrite)
    options = {"vary_by": vary_by, "saved_by": ["folder"]}
    described_df = describe(
        valid_df,
        with_file_speaker_name(prompts),
        writer,
        progress_folder,
        scheme,
        **options,
    )
    with new_run(spark, output) as run:
        run.write(
            rebalance_if_scattered(described_df, ["folder"]), by=["folder", "split"]
        )
        run.write_report(
            "misnamed_shards",
            speaker_df.filter(isnull("folder")).select("shard").distinct(),
        )
    return run.read()


def collect_answers(df: DataFrame, log_df: DataFrame, output: str) -> DataFrame:
    """Add the responses from a request log and write the corpus partitioned by split. Reports `failed_rows`."""
    with new_run(df.sparkSession, output) as run:
        run.write(request_log.with_logged_responses(df, log_df), by=["split"])
        described_df = run.read()
        failed_df = described_df.filter(col("state") == "failed")
        run.write_report(
            "failed_rows", failed_df.select("utt_id", "split", "n_requests")
        )
    return described_df


def resume_descriptions(
    tagged: DataFrame,
    checkpoint_files: DataFrame,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    *,
    scheme: BinningScheme = BinningScheme(),
    vary_by: str | None = None,
) -> DataFrame:
    """Restore descriptions from each shard's latest valid checkpoint and generate only the missing ones.

    Generator output is saved incrementally per shard and reused on restart. The run's `latest_steps` table
    records each shard's progress; use `saved_steps` to get it after an interruption. Reports `damaged_checkpoints`.
    """
    described_df = _describe_from_checkpoints(
        tagged,
        checkpoint_files,
        prompts,
        output,
        writer,
        scheme=scheme,
        vary_by=vary_by,
    )
    with new_run(tagged.sparkSession, output) as run:
        run.write(rebalance_for_write(described_df, ["shard"]), by=["shard"])
        written_df = run.read()
        run.write(_summarize_checkpoint_progress(written_df), name="latest_steps")
        run.write_report(
            "damaged_checkpoints",
            checkpoints.find_corrupt_checkpoints(checkpoint_files),
        )
    return written_df


def saved_steps(
    tagged: DataFrame,
    checkpoint_files: DataFrame,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter,
    **options,
) -> DataFrame:
    """Return per-shard progress from the checkpoints and the output `resume_descriptions` saved for the same arguments."""
    return _summarize_checkpoint_progress(
        _describe_from_checkpoints(
            tagged,
            checkpoint_files,
            prompts,
            output,
            writer,
            only_saved=True,
            **options,
        )
    )


def _describe_from_checkpoints(
    tagged: DataFrame,
    checkpoint_files: DataFrame,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter,
    **options,
) -> DataFrame:
    restored_df = checkpoints.with_restored_texts(tagged, checkpoint_files)
    restored_df = restored_df.withColumn("restored", isnotnull("restored_text"))
    progress_folder = get_progress_folder(tagged.sparkSession, output)
    described_df = describe(
        restored_df,
        prompts,
        writer,
        progress_folder,
        saved_by=["shard"],
        only_where=~col("restored"),
        **options,
    )
    return described_df.withColumn(
        "text_description", coalesce("restored_text", "text_description")
    )


def _summarize_checkpoint_progress(described_df: DataFrame) -> DataFrame:
    """Return, per shard, the last `step` up to which every row has a description, plus row and description counts."""
    first_missing_row = F.min(when(isnull("text_description"), col("row_no")))
    step = coalesce(
        floor(first_missing_row / ROWS_PER_STEP),
        ceil((F.max("row_no") + 1) / ROWS_PER_STEP),
    )
    counts = count("*").alias("n_rows"), count("text_description").alias("n_texts")
    return described_df.groupBy("shard").agg(step.alias("step"), *counts)
