"""Compare each deterministic query with its reference SQL."""

import pytest

from tests.comparison import assert_tables_equal, run_sql
from vocalog.queries import (
    annotation,
    annotation_sql,
    cleaning,
    cleaning_sql,
    combining,
    combining_sql,
    describing,
    describing_sql,
    recordings,
    recordings_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    tagging,
    tagging_sql,
)

SQL_BY_QUERY = {
    tagging.tag_corpora: tagging_sql.TAGGED_CORPORA,
    tagging.tag_each_shard: tagging_sql.TAGGED_PER_SHARD,
    tagging.tag_with_saved_edges: tagging_sql.TAGGED_BY_SAVED_EDGES,
    tagging.fit_bin_edges: tagging_sql.FITTED_EDGES,
    tagging.noise_labels_lower_range: tagging_sql.NOISE_FROM_LOWER_BOUND,
    tagging.speaker_pitch_labels: tagging_sql.SPEAKER_PITCH_LABELS,
    tagging.pitch_with_saved_edges: tagging_sql.PITCH_BY_SAVED_EDGES,
    tagging.select_low_pitched_fast_speech: tagging_sql.LOW_PITCHED_FAST_SPEECH,
    tagging.retag_after_new_shards: tagging_sql.CHANGED_KEYWORDS,
    tagging.sigma_outliers: tagging_sql.OUTLIERS,
    tagging.measure_histograms: tagging_sql.MEASURE_HISTOGRAMS,
    tagging.speaker_pitch_histograms: tagging_sql.SPEAKER_PITCH_HISTOGRAMS,
    tagging.quantile_edges: tagging_sql.QUANTILE_EDGES,
    annotation.annotate_clips: annotation_sql.ANNOTATED_CLIPS,
    annotation.interpolate_unvoiced_pitch: annotation_sql.PITCH_CONTOURS,
    annotation.speech_coverage: annotation_sql.SPEECH_COVERAGE,
    annotation.phonemize_transcripts: annotation_sql.PHONEMIZED_TRANSCRIPTS,
    annotation.speaking_rate_from_audio: annotation_sql.RATES_OVER_AUDIO,
    annotation.relabel_word_rate: annotation_sql.WORD_RATE_CLASSES,
    annotation.unknown_words: annotation_sql.UNKNOWN_WORDS,
    annotation.manifests_to_tagged_dataset: annotation_sql.TAGGED_MANIFEST_RECORDS,
    recordings.build_speaker_tables: recordings_sql.SPEAKER_TABLES,
    recordings.transcript_line_audit: recordings_sql.TRANSCRIPT_LINE_STATUS,
    recordings.import_csv_manifests: recordings_sql.MANIFEST_RECORDS,
    recordings.audio_durations: recordings_sql.AUDIO_DURATIONS,
    recordings.export_audio_files: recordings_sql.EXPORTED_FILES,
    recordings.export_audio_preview: recordings_sql.PREVIEW_FILES,
    recordings.split_vocals_from_stems: recordings_sql.VOCALS_AND_OTHERS,
    cleaning.drop_incomplete_rows: cleaning_sql.COMPLETE_ROWS,
    cleaning.incomplete_rows: cleaning_sql.INCOMPLETE_ROWS,
    cleaning.missing_value_counts: cleaning_sql.MISSING_VALUE_COUNTS,
    cleaning.orphan_audio_files: cleaning_sql.ORPHAN_FILES,
    cleaning.remove_bad_samples: cleaning_sql.GOOD_SAMPLES,
    cleaning.filter_clean_recordings: cleaning_sql.CLEAN_RECORDINGS,
    cleaning.cleaning_losses: cleaning_sql.CLEANING_LOSSES,
    cleaning.required_columns_check: cleaning_sql.MISSING_COLUMNS,
    combining.attach_file_names: combining_sql.ATTACHED_FILE_NAMES,
    combining.merge_audio_with_metadata: combining_sql.MERGED_CLIPS,
    combining.merge_into_audio_store: combining_sql.STORED_AUDIO_WITH_SETS,
    combining.grow_audio_store: combining_sql.STORED_AUDIO_WITH_SPEECH,
    combining.merge_violations: combining_sql.MERGE_VIOLATIONS,
    combining.add_gender_from_piped_roster: combining_sql.PIPED_ROSTER_GENDERS,
    combining.add_gender_from_tabbed_roster: combining_sql.TABBED_ROSTER_GENDERS,
    combining.union_corpora: combining_sql.UNIONED_CORPORA,
    combining.rename_speaker_files: combining_sql.SPEAKER_SHARD_NAMES,
    combining.upsert_annotations: combining_sql.CURRENT_ANNOTATIONS,
    describing.build_prompts: describing_sql.PROMPTS,
    describing.build_legacy_prompts: describing_sql.LEGACY_PROMPTS,
    describing.distinct_prompt_counts: describing_sql.PROMPT_COUNTS,
    describing.checkpoint_rotation: describing_sql.CHECKPOINTS_TO_KEEP,
    describing.collect_generated_descriptions: describing_sql.LOGGED_RESPONSES,
    describing.generation_chunks: describing_sql.CHUNK_PROGRESS,
    describing.description_keyword_audit: describing_sql.KEYWORD_MENTIONS,
    describing.head_of_selected_splits: describing_sql.SPLIT_HEADS,
    statistics.corpus_summary: statistics_sql.CORPUS_SUMMARY,
    statistics.category_value_counts: statistics_sql.CATEGORY_COUNTS,
    statistics.label_value_counts: statistics_sql.LABEL_COUNTS,
    statistics.label_migration: statistics_sql.LABEL_MIGRATION,
    statistics.saved_edge_coverage: statistics_sql.EDGE_COVERAGE,
    statistics.speaker_profiles: statistics_sql.SPEAKER_PROFILES,
    streams.stream_tag_utterances: streams_sql.TAGGED_COMPLETE_ROWS,
    streams.stream_hourly_label_counts: streams_sql.HOURLY_NOISE_COUNTS,
    streams.stream_closed_hour_totals: streams_sql.CLOSED_HOUR_TOTALS,
    streams.stream_speaker_pitch: streams_sql.CURRENT_SPEAKER_PITCH,
    streams.stream_measure_stats: streams_sql.MEASURE_STATISTICS,
    streams.stream_pair_clips_with_scores: streams_sql.SCORED_CLIPS,
    streams.stream_ingest_recordings: streams_sql.SPEAKER_TOTALS,
    streams.stream_generation_health: streams_sql.GENERATION_HEALTH,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, tables, query):
    assert_tables_equal(query(spark, tables), run_sql(tables, SQL_BY_QUERY[query]))


@parametrize_queries
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, odd, shuffle_joins, query):
    expected = run_sql(odd, SQL_BY_QUERY[query])
    assert len(expected) > 0
    assert_tables_equal(query(spark, odd), expected)


def test_phonemize_matches_sql_on_edge_cases_with_broadcast_lexicon(spark, odd):
    assert_tables_equal(
        annotation.phonemize_transcripts(spark, odd),
        run_sql(odd, annotation_sql.PHONEMIZED_TRANSCRIPTS),
    )
