"""End-to-end pipelines. Each stage writes its data and reports to its own output subfolder; see `stages` for restarts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct

from vocalog.measures import BinningScheme
from vocalog.operators import merging, side_files
from vocalog.operators.acoustics import AcousticModels
from vocalog.operators.annotation import get_audio_durations
from vocalog.operators.audio import AudioSource
from vocalog.operators.captions import RuleBasedWriter
from vocalog.operators.columns import require_columns
from vocalog.operators.descriptions import DescriptionWriter
from vocalog.operators.joins import salted_join
from vocalog.operators.prompts import PromptSettings
from vocalog.operators.shard_names import to_numbered_name
from vocalog.plans import annotate, clean, describe, export, tag
from vocalog.plans.stages import Stage, fingerprint, run_stages
from vocalog.plans.strict import raise_on_violations
from vocalog.sources.datasets import DEFAULT_SPLIT
from vocalog.sources.files import Folder
from vocalog.sources.outputs import new_run


@dataclass(frozen=True)
class AnnotationInputs:
    """Annotation inputs other than the clips: precomputed `tracks` and `segments`, or `models` to compute them."""

    lexicon: DataFrame
    store: AudioSource | None = None
    tracks: DataFrame | None = None
    segments: DataFrame | None = None
    models: AcousticModels = AcousticModels()
    text_column: str = "text"

    def recordings(self, clips: DataFrame) -> object:
        """Fingerprint the audio store. For a folder, use the size and modification time of each referenced file."""
        if not isinstance(self.store, Folder):
            return fingerprint(self.store)
        audio_paths = clips.filter(isnull("audio.bytes")).select("audio.path")
        return self.store, fingerprint(
            audio_paths.withColumn("version", self.store.version(col("path")))
        )

    def stage(self, by: Literal["shard", "split"], store_fingerprint: object) -> Stage:
        def run(clips: DataFrame, folder: str) -> DataFrame:
            model_output = annotate.resolve_model_output(
                clips, self.store, self.tracks, self.segments, self.models, folder
            )
            options = {"store": self.store, "by": by, "text_column": self.text_column}
            return annotate.annotate_corpus(
                clips, *model_output, self.lexicon, folder, **options
            )

        return Stage(
            "annotated",
            run,
            list((vars(self) | {"store": store_fingerprint}).values()),
            reads_back=True,
        )


def describe_voice(
    clips: DataFrame,
    annotation_inputs: AnnotationInputs,
    scheme: BinningScheme,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    per_row: bool = False,
) -> DataFrame:
    """Export, annotate, clean, tag and describe the raw clips of one named voice.

    Exported file names are carried through all later stages. Those of dropped rows are listed in the `dropped_rows`
    report of the `cleaned` stage.
    """
    annotate.require_tracks_or_models(
        annotation_inputs.tracks, annotation_inputs.models
    )
    scheme = scheme.without_pitch()
    store_fingerprint = annotation_inputs.recordings(clips)
    stages = [
        Stage(
            "exported",
            lambda rows, folder: export.export_audio(
                rows, annotation_inputs.store, folder
            ),
            [store_fingerprint],
        ),
        annotation_inputs.stage("shard", store_fingerprint),
        Stage("cleaned", clean.drop_incomplete),
        _build_tag_stage(scheme, ["shard"]),
        _build_describe_stage(
            scheme, prompts, writer, ["shard"], "clip_id" if per_row else None
        ),
    ]
    return run_stages(clips, stages, output)


def describe_corpora(
    clips: DataFrame,
    roster: DataFrame | None,
    annotation_inputs: AnnotationInputs,
    scheme: BinningScheme,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    *,
    per_row: bool = False,
    leading_split: str | None = "train",
    id_column: str = "sample_id",
) -> DataFrame:
    """Add gender, annotate, clean, fit shared bins, tag and describe multi-speaker corpora, then merge in their audio.

    `clips` holds all corpora. Gender comes from a parsed `roster`, or from the clips if that is None.
    `prompts.speaker_column` identifies the speaker for both pitch and names. Bin edges are saved in the `tagged` stage,
    and `merged` is partitioned by corpus and split. The merge fails if a clip and its description differ in `id_column`.
    """
    annotate.require_tracks_or_models(
        annotation_inputs.tracks, annotation_inputs.models
    )
    require_columns(
        clips,
        ["clip_id", "corpus", "split", "audio", id_column, prompts.speaker_column],
        "The recipe",
    )
    annotation_stage = annotation_inputs.stage(
        "split", annotation_inputs.recordings(clips)
    )

    def annotate_speakers(rows: DataFrame, folder: str) -> None:
        raise_on_violations(
            rows.groupBy("clip_id").count().filter("count > 1"), "Clips share an id"
        )
        rows = rows.withColumns(
            {"speaker_id": col(prompts.speaker_column), "utt_id": col("clip_id")}
        )
        annotation_stage.run(
            rows if roster is None else side_files.with_gender(rows, roster), folder
        )

    def merge_audio(described: DataFrame, folder: str) -> None:
        violations = merging.find_merge_violations(
            clips, described, "clip_id", id_column
        )
        raise_on_violations(
            violations.filter(col("problem") != "no_metadata"),
            "Clips and descriptions disagree",
        )
        clip_columns = [
            name for name in ("shard", "row_no", "speaker_id") if name in clips.columns
        ]
        audio = clips.select("clip_id", id_column, "audio", *clip_columns)
        drop_columns = ["utt_id", "speaker_id", *clip_columns]
        merged = merging.merge_metadata(
            audio, described, "clip_id", id_column, drop_columns
        ).drop(f"metadata_{id_column}")
        with new_run(clips.sparkSession, folder) as run:
            run.write(merged, by=["corpus", "split"])

    stages = [
        Stage(
            "annotated",
            annotate_speakers,
            [*annotation_stage.inputs, roster, prompts.speaker_column],
        ),
        Stage(
            "cleaned",
            lambda rows, folder: clean.drop_incomplete(rows, folder, by="split"),
        ),
        _build_tag_stage(scheme, ["split"], leading_split),
        _build_describe_stage(
            scheme, prompts, writer, ["split"], "clip_id" if per_row else None
        ),
        Stage("merged", merge_audio, [id_column]),
    ]
    return run_stages(clips, stages, output)


def describe_speaker_folder(
    rows: DataFrame,
    listing: DataFrame,
    scheme: BinningScheme,
    prompts: PromptSettings,
    output: str,
    writer: DescriptionWriter = RuleBasedWriter(),
    per_row: bool = True,
) -> DataFrame:
    """Clean and tag annotated single-speaker shards, relabel them by word rate, and describe them by speaker name.

    Shards named after the voice are normalised to `<number>_<name>`, and those with the same result share a folder.
    Only the `described` stage is partitioned by speaker. The others keep `shard` as a regular column to avoid small
    files, since creating and opening a file per speaker costs far more than processing that speaker's rows.
    """
    scheme = scheme.without_pitch()

    def describe_by_name(tagged: DataFrame, folder: str) -> DataFrame:
        options = {
            "scheme": scheme,
            "name": to_numbered_name(col("shard")),
            "vary_by": "utt_id" if per_row else None,
        }
        return describe.describe_speaker_shards(
            tagged, prompts, folder, writer, **options
        )

    stages = [
        Stage(
            "cleaned",
            lambda shards, folder: clean.drop_incomplete(shards, folder, by=None),
        ),
        _build_tag_stage(scheme, []),
        Stage(
            "relabelled",
            lambda tagged, folder: annotate.write_word_rates(tagged, listing, folder),
            [listing],
        ),
        Stage(
            "described", describe_by_name, [prompts, writer, per_row], reads_back=True
        ),
    ]
    return run_stages(rows, stages, output)


def tag_manifests(
    records: DataFrame,
    annotation_inputs: AnnotationInputs,
    scheme: BinningScheme,
    output: str,
) -> DataFrame:
    """Annotate and tag the recordings listed in parsed manifests, as the 'train' split and without embedding audio.

    Without tracks or models, only the speaking rate is computed, over each recording's full duration. Tracks and
    segments are joined to recordings on `audio_path`. Reports `rejected_lines` in the `imported` stage, and
    `dead_paths` and `unreadable_recordings` in `tagged`.
    """
    clips = records.filter(~col("rejected")).select(
        concat_ws(":", "manifest", "line_no").alias("clip_id"),
        lit(DEFAULT_SPLIT).alias("split"),
        "manifest",
        "line_no",
        "audio_path",
        col("transcript").alias("text"),
        struct(
            lit(None).cast("binary").alias("bytes"), col("audio_path").alias("path")
        ).alias("audio"),
    )

    def with_clip_ids(model_output: DataFrame | None) -> DataFrame | None:
        if model_output is None:
            return None
        require_columns(model_output, ["audio_path"], "Model output for manifests")
        clip_paths = clips.select("clip_id", "audio_path")
        return salted_join(
            clip_paths,
            model_output.drop("clip_id"),
            ["audio_path"],
            "inner",
            spread_by="clip_id",
        )

    def import_clips(_: DataFrame, folder: str) -> None:
        with new_run(records.sparkSession, folder) as run:
            run.write(clips)
            run.write_report(
                "rejected_lines",
                records.filter("rejected").select("manifest", "line_no", "line"),
            )

    def tag_available_measures(rows: DataFrame, folder: str) -> None:
        if annotation_inputs.segments is not None:
            rows = rows.join(
                get_audio_durations(clips, annotation_inputs.store), "clip_id"
            )
        filtered_scheme = scheme.only(
            *(measure for measure in scheme.measures if measure.column in rows.columns)
        )
        reports = {
            name: rows.filter(col("audio_status") == status).select(
                "manifest", "line_no", "audio_path"
            )
            for name, status in (
                ("dead_paths", "file_absent"),
                ("unreadable_recordings", "unreadable"),
            )
        }
        with_phoneme_rate = rows.withColumn("phoneme_rate", col("speaking_rate"))
        tag.tag_table(
            with_phoneme_rate, filtered_scheme, folder, ["split"], reports=reports
        )

    clip_inputs = replace(
        annotation_inputs,
        tracks=with_clip_ids(annotation_inputs.tracks),
        segments=with_clip_ids(annotation_inputs.segments),
        text_column="text",
    )
    annotation_stage = clip_inputs.stage("split", clip_inputs.recordings(clips))
    stages = [
        Stage("imported", import_clips),
        annotation_stage,
        Stage("tagged", tag_available_measures, [scheme]),
    ]
    return run_stages(records, stages, output)


def _build_tag_stage(
    scheme: BinningScheme, by: Sequence[str], leading_split: str | None = None
) -> Stage:
    def run(rows: DataFrame, folder: str) -> None:
        tag.tag_table(rows, scheme, folder, by, leading_split)

    return Stage("tagged", run, [scheme, leading_split])


def _build_describe_stage(
    scheme: BinningScheme,
    prompts: PromptSettings,
    writer: DescriptionWriter,
    by: Sequence[str],
    vary_by: str | None,
) -> Stage:
    def run(rows: DataFrame, folder: str) -> DataFrame:
        return describe.describe_corpus(
            rows, prompts, folder, writer, scheme=scheme, by=by, vary_by=vary_by
        )

    return Stage("described", run, [prompts, writer, vary_by], reads_back=True)
