"""Jobs that run a user-supplied model over all audio, batching clips of similar length.

Each job reports skipped clips as `left_out`, and writes the batch count and padding ratio to `summary.json`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from vocalog.operators import acoustics
from vocalog.operators.audio import AudioSource, load_payloads_with_layouts
from vocalog.operators.batching import (
    BATCH_STATS_COLUMNS,
    BatchResult,
    BatchConfig,
    Model,
    map_batches,
    summarise_padding,
)
from vocalog.operators.columns import quoted, require_columns, unpivot_entries
from vocalog.session import new_temp_folder
from vocalog.sources.outputs import Run, new_run
from vocalog.sources.sink import write_files


def write_results(
    run: Run,
    batch_result: BatchResult,
    by: tuple[str, ...] = (),
    linked: tuple[str, ...] = (),
) -> DataFrame:
    """Write a model's results as the run's table and read them back, so inference runs only once."""
    run.write(batch_result.rows, by=by, linked=linked)
    run.write_report("left_out", batch_result.left_out)
    run.write_json("summary.json", summarise_padding(run.read()))
    return run.read()


def run_model(
    clips: DataFrame,
    audio_source: AudioSource,
    model: Model,
    schema: str,
    output: str,
    batch_config: BatchConfig = BatchConfig(),
) -> DataFrame:
    """Run batch inference, then write and return results by `clip_id`. The model gives one dict per clip, matching `schema`."""
    with new_run(clips.sparkSession, output) as run:
        return write_results(
            run,
            map_batches(
                load_payloads_with_layouts(clips, audio_source),
                model,
                schema,
                batch_config,
            ),
        )


def score_audio(
    clips: DataFrame,
    audio_source: AudioSource,
    models: acoustics.AcousticModels,
    output: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Run the pitch, noise and quality models. Returns their tracks, and segments if there is a noise model."""
    with new_run(clips.sparkSession, output) as run:
        scored_df = write_results(
            run,
            acoustics.score_clips(
                load_payloads_with_layouts(clips, audio_source), models
            ),
        )
    return scored_df.drop("segments", *BATCH_STATS_COLUMNS), (
        acoustics.explode_segments(scored_df) if models.noise else None
    )


def separate_tracks(
    clips: DataFrame,
    audio_source: AudioSource,
    separator: Model,
    output: str,
    batch_config: BatchConfig = acoustics.SEPARATOR_BATCHING,
    audio_column: str = "audio",
) -> DataFrame:
    """Write the corpus partitioned by split, replacing its audio with `vocals` and `others` tracks saved as WAV files.

    The files are `<track>/<clip_id>.wav` in the run's folder. They are much larger than the input, so the audio is
    stored only there: the audio columns hold file paths, and their bytes are loaded when the corpus is read. A retried
    task rewrites its files and their listing entries. Returns the file listing, stored as `files`: `clip_id`, `track`,
    `file_name`, `n_samples`, `rms` and `n_bytes`.
    """
    require_columns(clips, ["clip_id", "split", audio_column], "Separating")
    passthrough_columns = [
        name for name in clips.columns if name not in ("clip_id", audio_column)
    ]
    packed_df = clips.select(
        "clip_id",
        clips[audio_column].alias("audio"),
        struct(*passthrough_columns).alias("_row"),
    )
    separated_df, skipped_clips = acoustics.separate_vocals(
        load_payloads_with_layouts(packed_df, audio_source, ["_row"]),
        separator,
        batch_config,
    )
    unpacked_df = separated_df.select(
        "*",
        *(
            col("_row")[name].alias(name)
            for name in passthrough_columns
            if name not in separated_df.columns
        ),
    )
    tracks = {
        name: {
            "file_name": col(f"{name}.path"),
            "content": col(f"{name}.bytes"),
            "rms": col(f"{name}_rms"),
        }
        for name in acoustics.OUTPUT_TRACKS
    }
    path_only_columns = {
        name: col(name).withField("bytes", lit(None).cast("binary")).alias(name)
        for name in tracks
    }
    # Only a clip's first track carries its corpus row, so all of the row's fields must be nullable.
    schema = unpacked_df.drop("_row").schema.toNullable()
    row_struct = struct(
        *(path_only_columns.get(name, quoted(name)) for name in schema.names)
    ).cast(schema)
    files = unpivot_entries(
        unpacked_df.withColumn("_row", row_struct),
        ["clip_id", "n_samples", "_row"],
        "track",
        tracks,
    )
    file_columns = ["clip_id", "track", "file_name", "n_samples", "rms"]
    is_first_track = col("track") == acoustics.OUTPUT_TRACKS[0]
    listing_columns = [*file_columns, when(is_first_track, col("_row")).alias("_row")]
    listing_path = new_temp_folder(clips.sparkSession, "tracks")
    with new_run(clips.sparkSession, output) as run:
        listing_df = write_files(
            files,
            col("file_name"),
            col("content"),
            run.path,
            listing_path,
            listing_columns,
        )
        corpus = listing_df.filter(is_first_track).select("_row.*")
        write_results(
            run,
            BatchResult(corpus, skipped_clips),
            by=("split",),
            linked=acoustics.OUTPUT_TRACKS,
        )
        run.write(listing_df.drop("_row"), name="files")
    return run.read("files")
