"""CLI commands. Each takes paths and plain values, reads its inputs, and runs a plan."""

from vocalog.commands import (
    cleaning,
    combining,
    describing,
    inspecting,
    recordings,
    tagging,
    updating,
    watching,
)

COMMANDS = (
    recordings.build_speaker_tables,
    recordings.import_manifests,
    recordings.convert,
    recordings.convert_mixed,
    recordings.take_inventory,
    recordings.measure_recordings,
    recordings.transcode,
    recordings.export_audio,
    recordings.export_preview,
    recordings.prepare_waveforms,
    recordings.separate,
    recordings.split_vocals,
    recordings.annotate,
    recordings.tag_manifests,
    cleaning.drop_incomplete,
    cleaning.list_orphans,
    cleaning.remove_bad_samples,
    cleaning.keep_clean,
    combining.unite,
    combining.attach_file_names,
    combining.merge,
    combining.add_gender,
    combining.rename_speaker_shards,
    combining.upsert,
    tagging.tag,
    tagging.tag_shards,
    tagging.fit_edges,
    tagging.retag,
    tagging.relabel_word_rate,
    describing.describe,
    describing.describe_speakers,
    describing.describe_voice,
    describing.describe_corpora,
    describing.describe_speaker_folder,
    describing.write_prompts,
    describing.collect_answers,
    describing.resume,
    updating.refresh,
    updating.store_audio,
    updating.add_clips,
    updating.merge_set,
    updating.rebuild_table,
    updating.remove_rows,
    updating.withdraw_speakers,
    updating.set_values,
    watching.watch_tags,
    watching.watch_noise,
    watching.watch_hours,
    watching.watch_pitch,
    watching.watch_measures,
    watching.watch_scores,
    watching.watch_recordings,
    watching.watch_generation,
    inspecting.show,
    inspecting.count_rows,
    inspecting.count_values,
    inspecting.check_audio,
    inspecting.check_columns,
    inspecting.histograms,
    inspecting.query,
)
