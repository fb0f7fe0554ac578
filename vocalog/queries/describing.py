"""Queries that build prompts, generate descriptions and report the status of description runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from vocalog import vocabulary
from vocalog.measures import BinningScheme
from vocalog.operators import checkpoints, prompts, request_log, side_files, tagging
from vocalog.operators.prompts import PromptSettings
from vocalog.operators.ranking import limit_per_group
from vocalog.plans import describe, recipes
from vocalog.queries.combining import SPEAKER_CORPUS
from vocalog.session import new_temp_folder
from vocalog.sources.datasets import select_splits
from vocalog.sources.tables import read_settings, read_table, read_tables

VOICE_NAME = "Velmira"


def _tagged(
    spark: SparkSession, tables: str, legacy: bool = False
) -> tuple[DataFrame, PromptSettings, BinningScheme]:
    """Tag utterances using saved bin edges and return them with the matching prompt settings and binning scheme."""
    config = read_settings(spark, tables)
    scheme = config.scheme("v1").without_quality() if legacy else config.scheme("v2")
    settings = PromptSettings(
        legacy,
        config.templates,
        speaker_names=config.speaker_names,
        accent_column="accent",
    )
    return (
        tagging.tag(read_table(spark, tables, "utterances"), scheme),
        settings,
        scheme,
    )


def _quality_verdict(scheme: BinningScheme) -> Column:
    return prompts.verdict(scheme, col("sdr_noise"), col("reverberation")).alias(
        "verdict"
    )


def build_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """Build a prompt for each utterance, including the speaker name and accent when known."""
    tagged, settings, _ = _tagged(spark, tables)
    return describe.write_prompts(
        tagged, settings, new_temp_folder(spark, "chats")
    ).select("utt_id", "template", "prompt")


def build_legacy_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """Build a prompt for each utterance using the legacy templates and keywords."""
    tagged, settings, _ = _tagged(spark, tables, legacy=True)
    return prompts.with_prompts(tagged, settings).select("utt_id", "template", "prompt")


def distinct_prompt_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count occurrences of each distinct prompt to estimate the size of a description run."""
    tagged, settings, _ = _tagged(spark, tables)
    return prompts.count_prompts(tagged, settings)


def describe_utterances(spark: SparkSession, tables: str) -> DataFrame:
    """Generate a rule-based description per utterance, with a quality verdict for very poor or very good recordings."""
    tagged, settings, scheme = _tagged(spark, tables)
    described = describe.describe_corpus(
        tagged, settings, new_temp_folder(spark, "described"), scheme=scheme
    )
    result = prompts.with_keywords(described, settings)
    return result.select(
        "utt_id", "split", "template", _quality_verdict(scheme), "text_description"
    )


def describe_corpora_from_scratch(spark: SparkSession, tables: str) -> DataFrame:
    """Run gender lookup, annotation, cleaning, shared binning and description on all raw corpora, keeping the audio."""
    config = read_settings(spark, tables)
    scheme = config.scheme("v2", saved_edges=False)
    settings = PromptSettings(
        templates=config.templates, speaker_names=config.speaker_names
    )
    clips, lines, lexicon = read_tables(spark, tables, "clips", "text_lines", "lexicon")
    roster = side_files.parse_roster(
        side_files.filter_by_folder(lines, "rosters_piped/"),
        side_files.PIPE_DELIMITED_ROSTER,
    )
    tracks, segments = read_tables(spark, tables, "clip_tracks", "voice_segments")
    annotation_inputs = recipes.AnnotationInputs(
        lexicon, tracks=tracks, segments=segments, text_column="transcription"
    )
    merged = recipes.describe_corpora(
        clips,
        roster,
        annotation_inputs,
        scheme,
        settings,
        new_temp_folder(spark, "corpora"),
    )
    output_columns = (
        "template",
        "prompt",
        _quality_verdict(scheme),
        "text_description",
        sha2("audio.bytes", 256).alias("sha256"),
    )
    label_columns = "gender", *scheme.label_columns
    return prompts.with_prompts(merged, settings).select(
        "clip_id", "corpus", "split", *label_columns, *output_columns
    )


def describe_speaker_files(spark: SparkSession, tables: str) -> DataFrame:
    """Generate descriptions using the speaker name from each shard's file name."""
    config = read_settings(spark, tables)
    scheme = config.scheme("v2").without_pitch()
    tagged = tagging.tag(
        read_table(spark, tables, "utterances").filter(col("corpus") == SPEAKER_CORPUS),
        scheme,
    )
    settings = PromptSettings(templates=config.templates)
    output_path = new_temp_folder(spark, "described")
    described = describe.describe_speaker_shards(
        tagged, settings, output_path, scheme=scheme
    )
    result = prompts.with_prompts(described, describe.with_file_speaker_name(settings))
    return result.select(
        "utt_id",
        "file_speaker_id",
        "speaker_name",
        "folder",
        "prompt",
        "text_description",
    )


def speaker_shards_to_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and tag the per-speaker shards, relabel them by word rate, and sample a description for each row."""
    config = read_settings(spark, tables)
    utterances, wav_listing = read_tables(spark, tables, "utterances", "wav_listing")
    speaker_utterances = utterances.filter(col("corpus") == SPEAKER_CORPUS)
    settings = PromptSettings(templates=config.templates)
    output_path = new_temp_folder(spark, "speakers")
    described = recipes.describe_speaker_folder(
        speaker_utterances, wav_listing, config.scheme("v2"), settings, output_path
    )
    result = prompts.with_prompts(described, describe.with_file_speaker_name(settings))
    return result.select(
        "utt_id",
        "folder",
        "speaker_name",
        "speaking_rate",
        "prompt",
        "text_description",
    )


def raw_clips_to_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Export, annotate, clean, tag and describe the raw clips, attributing them all to a single named speaker."""
    config = read_settings(spark, tables)
    scheme = config.scheme("v2").without_pitch()
    settings = PromptSettings(
        templates=config.templates, single_speaker=True, speaker_name=VOICE_NAME
    )
    clips, *inputs = read_tables(
        spark,
        tables,
        "clips",
        "lexicon",
        "audio_files",
        "clip_tracks",
        "voice_segments",
    )
    annotation_inputs = recipes.AnnotationInputs(*inputs, text_column="transcription")
    described = recipes.describe_voice(
        clips, annotation_inputs, scheme, settings, new_temp_folder(spark, "voice")
    )
    result = prompts.with_prompts(described, settings)
    return result.select(
        "file_name", "clip_id", *scheme.label_columns, "prompt", "text_description"
    )


def resume_from_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Restore each utterance's description from a checkpoint, or generate one from the built-in keywords."""
    scheme = BinningScheme(labels=vocabulary.LABELS_V2, edges=vocabulary.EDGES_V2)
    tagged = tagging.tag(read_table(spark, tables, "utterances"), scheme)
    checkpoint_files = read_table(spark, tables, "checkpoint_files")
    settings = PromptSettings(stand_in="unknown")
    resumed = describe.resume_descriptions(
        tagged,
        checkpoint_files,
        settings,
        new_temp_folder(spark, "described"),
        scheme=scheme,
    )
    return resumed.select(
        "utt_id",
        "shard",
        "resumed_step",
        "restored",
        "restored_text",
        "text_description",
    )


def checkpoint_rotation(spark: SparkSession, tables: str) -> DataFrame:
    """List each shard's checkpoints, marking only the latest for retention."""
    return checkpoints.plan_rotation(
        read_table(spark, tables, "checkpoint_files"), limit=1
    )


def collect_generated_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each utterance with its response from the request log, or the reason it is missing."""
    utterances, llm_replies = read_tables(spark, tables, "utterances", "llm_replies")
    described = describe.collect_answers(
        utterances, llm_replies, new_temp_folder(spark, "described")
    )
    return described.select(
        "utt_id", "split", "state", "n_requests", "text_description"
    )


def generation_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Divide each split into 1000-row chunks and report which are incomplete."""
    utterances, llm_replies = read_tables(spark, tables, "utterances", "llm_replies")
    return request_log.compute_chunk_progress(
        utterances, llm_replies, ["corpus", "split"]
    )


def description_keyword_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often each prompt keyword appears in the LLM's responses."""
    return request_log.audit_keywords(read_table(spark, tables, "llm_replies"))


def head_of_selected_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 128 rows of each corpus's 'train' and 'dev' splits, for a trial run."""
    utterances = select_splits(read_table(spark, tables, "utterances"), "train+dev")
    first_rows = limit_per_group(utterances, ["corpus", "split"], ["utt_id"], limit=128)
    return first_rows.select(
        "utt_id", "corpus", "split", col("position").cast("int"), "sample_id"
    )
