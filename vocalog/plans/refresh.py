"""Incremental refresh of an exported, annotated and described corpus.

The expensive steps cache their results per clip in subfolders of the output, each with a digest of its inputs:

    exported    the audio, and the clip's shard and row
    measured    the tracks and segments, the model names, and the audio if the step reads it
    spelled     the transcript and the lexicon
    described   the prompt and the writer

A step processes only clips with no cached result for their digest. Cleaning and tagging are simple projections and
always rerun. The corpus is written last, so an interruption leaves the previous state readable and loses only one step.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from vocalog.measures import BinningScheme
from vocalog.operators import annotation, changes, cleaning, tagging
from vocalog.operators.audio import with_audio_version
from vocalog.operators.captions import RuleBasedWriter
from vocalog.operators.changes import DIGEST_COLUMN, digest
from vocalog.operators.columns import rename, require_columns, move_column_first
from vocalog.operators.descriptions import DescriptionWriter, describe
from vocalog.operators.joins import lookup_join, measured
from vocalog.operators.layout import rebalance_for_write
from vocalog.operators.phonemes import with_phonemes
from vocalog.operators.prompts import PLACEHOLDERS, PromptSettings, with_prompts
from vocalog.plans import annotate, export
from vocalog.plans.recipes import AnnotationInputs
from vocalog.plans.stages import fingerprint
from vocalog.plans.strict import raise_on_violations
from vocalog.plans.tag import NUMERIC_RATE_COLUMN
from vocalog.session import materialize, materialize_and_sum, stage
from vocalog.sources.outputs import Run, get_latest_run, new_run, get_progress_folder

INPUTS_DIGEST_COLUMN = "inputs_digest"

_TRACK_COLUMNS = ("pitch", "periodicity", "snr", "c50", "stoi", "sdr", "pesq")
_SEGMENT_COLUMNS = ("seg_no", "seg_start", "seg_end")
_EXPORTED_FILE_KEY = ["export_folder", "file_name"]


def refresh_corpus(
    clips: DataFrame,
    annotation_inputs: AnnotationInputs,
    scheme: BinningScheme,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    per_row: bool = False,
) -> DataFrame:
    """Create or incrementally update the output from `clips`, a full snapshot of the current corpus.

    `clip_id` must be stable across runs. The result has one row per clip, with its `change` status since the previous
    run. Its audio is at `file_name` in `export_folder`, relative to the output. Clips that cleaning would drop have
    `kept` set to false and no keywords or description. `summary.json` counts the changes and the clips processed by
    each step. Reports `removed_clips` and `superseded_files` (files no longer referenced by any clip).
    """
    annotate.require_tracks_or_models(
        annotation_inputs.tracks, annotation_inputs.models
    )
    clips = rename(clips, {annotation_inputs.text_column: "text"})
    require_columns(clips, ["clip_id", "shard", "row_no", "audio"], "Refreshing")
    rows = stage(_with_input_digests(clips, annotation_inputs))
    raise_on_violations(
        rows.groupBy("clip_id").count().filter("count > 1 OR clip_id IS NULL"),
        "Clips lack an id of their own",
    )

    steps = _IncrementalSteps(output)
    tagged = _tagged(
        _annotate_incrementally(steps, clips, rows, annotation_inputs),
        scheme.without_pitch(),
    )
    rows = _describe_incrementally(steps, tagged, scheme, prompts, writer, per_row)

    previous_run = get_latest_run(clips.sparkSession, output)
    previous_rows = previous_run.read() if previous_run else None
    with new_run(clips.sparkSession, output) as run:
        snapshot = move_column_first(
            changes.with_change_status(rows, previous_rows, INPUTS_DIGEST_COLUMN),
            "file_name",
        )
        observation = Observation()
        counts = (
            count_if(col("change") == status).alias(f"n_{status}")
            for status in ("new", "changed", "unchanged")
        )
        run.write(
            rebalance_for_write(snapshot, ["shard"]).observe(observation, *counts),
            by=["shard"],
        )
        n_removed = _report_removals(run, tagged, previous_rows)
        run.write_json(
            "summary.json",
            observation.get | {"n_removed": n_removed, "n_computed": steps.n_computed},
        )
    return run.read()


@dataclass
class _IncrementalSteps:
    output: str
    n_computed: dict[str, int] = field(default_factory=dict)

    def apply(
        self,
        name: str,
        rows: DataFrame,
        input_digest: Column,
        compute: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Save and return the step's result for each row, computing it only where `input_digest` is new for the clip."""
        spark = rows.sparkSession
        folder = f"{self.output}/{name}"
        previous_run = get_latest_run(spark, folder)
        results, self.n_computed[name] = changes.compute_incrementally(
            rows.withColumn(DIGEST_COLUMN, input_digest),
            previous_run and previous_run.read(),
            compute,
        )
        with new_run(spark, folder) as run:
            run.write(results)
        return run.read()


def _join_step_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Join a step's results and combine its digest with each row's input digest."""
    result_columns = [name for name in results.columns if name != "clip_id"]
    return (
        rows.drop(*result_columns)
        .join(results, "clip_id", "left")
        .withColumn(INPUTS_DIGEST_COLUMN, digest(INPUTS_DIGEST_COLUMN, DIGEST_COLUMN))
        .drop(DIGEST_COLUMN)
    )


def _settings_fingerprint(*values: object) -> Column:
    return lit(repr(list(map(fingerprint, values))))


def _with_input_digests(
    clips: DataFrame, annotation_inputs: AnnotationInputs
) -> DataFrame:
    """Drop each clip's audio and add digests of its audio, tracks, segments and whole row.

    Clips whose audio is in the store keep its path in `_named_file`.
    """
    with_paths = clips.drop(INPUTS_DIGEST_COLUMN).withColumn(
        "_named_file", when(isnull("audio.bytes"), col("audio.path"))
    )
    rows = with_audio_version(with_paths, annotation_inputs.store, "_audio")
    sources = {
        "_tracks": (annotation_inputs.tracks, _TRACK_COLUMNS),
        "_segments": (annotation_inputs.segments, _SEGMENT_COLUMNS),
    }
    for name, (table, columns) in sources.items():
        if table is None:
            rows = rows.withColumn(name, lit(0))
        else:
            rows = rows.join(
                changes.compute_clip_digests(table, columns, name), "clip_id", "left"
            )
    return rows.withColumn(
        INPUTS_DIGEST_COLUMN, changes.row_digest(rows.drop("_named_file"))
    )


def _with_audio(pending: DataFrame, clips: DataFrame) -> DataFrame:
    """Return the pending clips with `audio` as either bytes or a path, so that path lookups never scan `clips`."""

    def select_audio(rows: DataFrame, content: Column, path: Column) -> DataFrame:
        audio = struct(content.alias("bytes"), path.alias("path"))
        return rows.select("clip_id", "shard", "row_no", audio.alias("audio"))

    file_path = col("_named_file")
    embedded_ids = pending.filter(file_path.isNull()).select("clip_id")
    embedded = lookup_join(
        clips, embedded_ids, ["clip_id"], "left_semi", spread_by=None
    )
    external = select_audio(
        pending.filter(file_path.isNotNull()), lit(None).cast("binary"), file_path
    )
    return select_audio(
        embedded, col("audio.bytes"), lit(None).cast("string")
    ).unionByName(external)


def _annotate_incrementally(
    steps: _IncrementalSteps,
    clips: DataFrame,
    rows: DataFrame,
    annotation_inputs: AnnotationInputs,
) -> DataFrame:
    store = annotation_inputs.store
    models = annotation_inputs.models
    has_segments = annotation_inputs.segments is not None or models.noise is not None

    def export_files(pending: DataFrame) -> DataFrame:
        with new_run(clips.sparkSession, f"{steps.output}/audio") as run:
            pending_clips = _with_audio(pending, clips)
            return export.write_audio_files(pending_clips, store, run).withColumn(
                "export_folder", lit(f"audio/{run.name}")
            )

    def compute_measures(pending: DataFrame) -> DataFrame:
        pending_ids = measured(pending.select("clip_id"))

        def filter_pending(
            table: DataFrame | None, spread_by: str | None = None
        ) -> DataFrame | None:
            return (
                None
                if table is None
                else lookup_join(
                    table, pending_ids, ["clip_id"], "left_semi", spread_by=spread_by
                )
            )

        pending_clips = filter_pending(clips)
        segments = filter_pending(annotation_inputs.segments, "seg_no")
        if segments is not None:
            # Materialize the segments because both the noise and speech duration measures read them.
            segments = materialize(segments.select("clip_id", *_SEGMENT_COLUMNS))
        model_output = annotate.resolve_model_output(
            pending_clips,
            store,
            filter_pending(annotation_inputs.tracks),
            segments,
            models,
            steps.output,
        )
        return annotation.join_measures(
            pending_ids.rows,
            annotation.compute_acoustic_measures(pending_clips, *model_output, store),
        )

    def phonemize(pending: DataFrame) -> DataFrame:
        return with_phonemes(pending, annotation_inputs.lexicon, "clip_id").select(
            "clip_id", "phonemes"
        )

    audio_digest = col("_audio") if models.given or not has_segments else lit(0)
    export_inputs = rows.select("clip_id", "shard", "row_no", "_audio", "_named_file")
    measure_inputs = rows.select("clip_id", "_audio", "_tracks", "_segments")
    for results in [
        steps.apply(
            "exported", export_inputs, digest("_audio", "shard", "row_no"), export_files
        ),
        steps.apply(
            "measured",
            measure_inputs,
            digest(
                audio_digest,
                "_tracks",
                "_segments",
                _settings_fingerprint(models, has_segments),
            ),
            compute_measures,
        ),
        steps.apply(
            "spelled",
            rows.select("clip_id", "text"),
            digest("text", _settings_fingerprint(annotation_inputs.lexicon)),
            phonemize,
        ),
    ]:
        rows = _join_step_results(rows, results)
    return annotation.with_speaking_rate(rows, has_segments).drop(
        "_audio", "_named_file", "_tracks", "_segments"
    )


def _tagged(rows: DataFrame, scheme: BinningScheme) -> DataFrame:
    rows = stage(
        rows.withColumns(
            {
                "kept": cleaning.is_complete(rows),
                NUMERIC_RATE_COLUMN: col("speaking_rate"),
            }
        )
    )
    tagged = tagging.tag(rows, tagging.fit_scheme(rows.filter("kept"), scheme).scheme)
    return tagged.withColumns(
        {name: when(col("kept"), col(name)) for name in scheme.label_columns}
    )


def _describe_incrementally(
    steps: _IncrementalSteps,
    rows: DataFrame,
    scheme: BinningScheme,
    prompts: PromptSettings,
    writer: DescriptionWriter,
    per_row: bool,
) -> DataFrame:
    def generate_descriptions(pending: DataFrame) -> DataFrame:
        progress_folder = get_progress_folder(rows.sparkSession, steps.output)
        vary_by = "clip_id" if per_row else None
        descriptions = describe(
            pending, prompts, writer, progress_folder, scheme, vary_by=vary_by
        )
        return descriptions.select("clip_id", "text_description")

    prompt_rows = with_prompts(rows.filter("kept"), prompts).withColumn(
        "_prompt", digest("prompt")
    )
    input_digest = digest(
        "_prompt", _settings_fingerprint(writer, per_row, scheme.labels)
    )
    prompt_columns = (
        *PLACEHOLDERS,
        prompts.accent_column,
        prompts.name_column,
        prompts.speaker_column,
    )
    input_columns = (
        name
        for name in rows.columns
        if name in ("clip_id", "split", "row_no", *prompt_columns)
    )
    return _join_step_results(
        rows,
        steps.apply(
            "described",
            prompt_rows.select(*input_columns, "_prompt"),
            input_digest,
            generate_descriptions,
        ),
    )


def _report_removals(run: Run, rows: DataFrame, previous_rows: DataFrame | None) -> int:
    """Report the clips and files in `previous_rows` that are missing from `rows`. Returns the number of removed clips."""
    previous_rows = rows.limit(0) if previous_rows is None else previous_rows
    file_digest = digest(*_EXPORTED_FILE_KEY)
    previous_files = previous_rows.select(
        "clip_id", "shard", "row_no", *_EXPORTED_FILE_KEY
    )
    joined = previous_files.join(
        rows.select("clip_id", file_digest.alias("_file")), "clip_id", "left"
    )
    stale, n_stale = materialize_and_sum(
        joined.filter(~file_digest.eqNullSafe(col("_file"))), lit(1)
    )
    run.write_report(
        "removed_clips",
        stale.filter(isnull("_file")).select("clip_id", "shard", "row_no"),
    )
    stale_files = stale.filter(col("file_name") != "").select(*_EXPORTED_FILE_KEY)
    # Another clip with the same shard and row may still reference the file.
    run.write_report(
        "superseded_files",
        stale_files.join(rows, _EXPORTED_FILE_KEY, "anti") if n_stale else stale_files,
    )
    return run.report("removed_clips").count() if n_stale else 0
