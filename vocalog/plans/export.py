"""Jobs that export audio as WAV files, preprocessed waveforms or separated tracks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, length, lit, sha2, when

from vocalog.functions import paths
from vocalog.functions.wav import Decoder
from vocalog.operators import acoustics, audio, frames
from vocalog.operators.columns import require_columns, move_column_first
from vocalog.operators.joins import lookup_join
from vocalog.operators.layout import rebalance_for_write, rebalance_if_scattered
from vocalog.operators.ranking import limit_per_group
from vocalog.sources.outputs import Run, list_complete_runs, new_run
from vocalog.sources.sink import write_files

PREVIEW_ROWS = 10
_REQUIRED_COLUMNS = ("clip_id", "shard", "row_no", "audio")


def _export_columns(payload: Column) -> dict[str, Column]:
    file_name = when(
        payload.isNotNull(), paths.export_file_name(col("shard"), col("row_no"))
    ).otherwise("")
    return {"file_name": file_name, "sha256": sha2(payload, 256)}


def write_audio_files(
    clips: DataFrame, audio_source: audio.AudioSource, run: Run
) -> DataFrame:
    """Write each clip's payload to `audio_outputs/` in a run, and return the list that is stored there as `files`.

    It has `clip_id`, `file_name`, which is empty without a payload, `source`, `sha256` and `n_bytes`.
    """
    payload = col("payload")
    export_df = audio.with_payload(
        clips.select(*_REQUIRED_COLUMNS), audio_source
    ).withColumns(_export_columns(payload))
    listing_columns = ["clip_id", "file_name", "source", "sha256"]
    return write_files(
        export_df,
        col("file_name"),
        payload,
        run.path,
        f"{run.path}/files",
        listing_columns,
    )


def export_audio(
    clips: DataFrame,
    audio_source: audio.AudioSource,
    output: str,
    unreadable_shards: DataFrame | None = None,
) -> DataFrame:
    """Write each clip's payload to `audio_outputs/` and the shards again with `file_name` in front.

    The shards also get `source`, `n_bytes` and `sha256`. Files and shards are written into
    the run's own folder, so no file of an earlier run is among them. `summary.json` names that folder, from
    which the file names count, and the `superseded_runs`, whose files can go. Reports `rows_without_audio`.
    """
    require_columns(clips, _REQUIRED_COLUMNS, "Exporting audio")
    audio_bytes = col("audio.bytes")
    file_columns = _export_columns(audio_bytes) | {
        "source": lit("bytes"),
        "n_bytes": length(audio_bytes).cast("bigint"),
    }
    with new_run(clips.sparkSession, output) as run:
        files = write_audio_files(clips, audio_source, run)
        # Rows with embedded audio derive their file columns directly, so only the others need to join the listing.
        non_embedded_df = (
            clips.filter(audio_bytes.isNull())
            .drop(*file_columns)
            .join(files.filter("source != 'bytes'"), "clip_id")
        )
        shards = (
            clips.filter(audio_bytes.isNotNull())
            .withColumns(file_columns)
            .unionByName(rebalance_for_write(non_embedded_df, ["shard"]))
        )
        run.write(move_column_first(shards, "file_name"), by=["shard"])
        written_df = run.read()
        missing_audio_df = written_df.filter(col("source") == "none")
        run.write_report(
            "rows_without_audio", missing_audio_df.select("clip_id", "shard", "row_no")
        )
        superseded_paths = [
            previous_run.path
            for previous_run in list_complete_runs(clips.sparkSession, output)
        ]
        run.write_json(
            "summary.json", {"folder": run.path, "superseded_runs": superseded_paths}
        )
        if unreadable_shards is not None:
            run.write_report("unreadable_shards", unreadable_shards)
    return written_df


def export_preview(
    clips: DataFrame,
    audio_source: audio.AudioSource,
    output: str,
    n_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write the first `n_rows` clips of each shard to `preview/<shard>/` under their original file names.

    If clips in a shard share a file name, only the last one with a payload is `written`.
    """
    require_columns(clips, _REQUIRED_COLUMNS, "Exporting a preview")
    first_rows = limit_per_group(
        clips.select("shard", "row_no"), ["shard"], ["row_no"], n_rows
    )
    cutoffs = first_rows.groupBy("shard").agg(F.max("row_no").alias("last_row"))
    joined_df = lookup_join(
        clips.select(*_REQUIRED_COLUMNS),
        cutoffs,
        ["shard"],
        "inner",
        spread_by="row_no",
    )
    payload = col("payload")
    row_no = col("row_no")
    last_row_per_name = F.max(when(payload.isNotNull(), row_no)).over(
        Window.partitionBy("shard", "file_name")
    )
    preview_df = (
        audio.with_payload(joined_df.filter(row_no <= col("last_row")), audio_source)
        .withColumn("file_name", paths.preview_name(col("audio.path"), row_no))
        .select("clip_id", "shard", "row_no", "file_name", "payload")
        .withColumns(
            {
                "_size": length(payload).cast("bigint"),
                "_last": row_no.eqNullSafe(last_row_per_name),
            }
        )
    )
    target_path = concat_ws(
        "/",
        lit("preview"),
        paths.strip_suffix(col("shard"), paths.SHARD_SUFFIX),
        "file_name",
    )
    content = when(col("_last"), payload)
    listing_columns = ["clip_id", "shard", "row_no", "file_name"]
    with new_run(clips.sparkSession, output) as run:
        files = write_files(
            preview_df,
            target_path,
            content,
            run.path,
            f"{run.path}/files",
            [*listing_columns, "_size"],
        )
        run.write(
            files.select(
                *listing_columns,
                col("_size").alias("n_bytes"),
                isnotnull("n_bytes").alias("written"),
            )
        )
    return run.read()


def prepare_waveforms(
    clips: DataFrame,
    audio_source: audio.AudioSource,
    output: str,
    sample_rate: int = acoustics.MODEL_SAMPLE_RATE,
    max_seconds: int = acoustics.QUALITY_SECONDS,
) -> DataFrame:
    """Write all audio as mono waveforms at `sample_rate`, at most `max_seconds` long. Reports `unreadable_clips`."""
    payloads = audio.prepare_model_inputs(clips, audio_source)
    with new_run(clips.sparkSession, output) as run:
        run.write(acoustics.prepare_waveforms(payloads, sample_rate, max_seconds))
        written_df = run.read()
        run.write_report(
            "unreadable_clips",
            clips.select("clip_id").join(written_df, "clip_id", "left_anti"),
        )
    return written_df


def transcode(
    clips: DataFrame,
    audio_source: audio.AudioSource,
    output: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write the shards with their audio embedded as 16-bit PCM, which all jobs support. Reports `unreadable_clips`."""
    with new_run(clips.sparkSession, output) as run:
        run.write(
            audio.transcoded(
                rebalance_if_scattered(clips, ["shard"]), audio_source, decoder
            ),
            by=["shard"],
        )
        unreadable_clips = run.read().filter("audio_status = 'unreadable'")
        run.write_report(
            "unreadable_clips",
            unreadable_clips.select("clip_id", "shard", "row_no", "source"),
        )
    return run.read()


def split_vocals(stems: DataFrame, output: str) -> DataFrame:
    """Write `vocals` and `others` as audio columns and return them as samples. Reports `incomplete_clips`."""
    mixed_df = frames.mix_stems(stems)
    with new_run(stems.sparkSession, output) as run:
        run.write(audio.encode_audio_columns(mixed_df, ["vocals", "others"]))
        run.write_report("incomplete_clips", frames.find_incomplete_stems(stems))
    return mixed_df
