"""Load, validate and process clip audio.

A clip's payload is `audio.bytes`, falling back to the content of the store's file at `audio.path`. A store is
either a folder of files or a table with `path` and `content` columns. Audio is by far the largest column, so
embedded audio is only shuffled here when the input is too small to use all cores.

Folder stores accept WAV in any of `wav.ENCODINGS`. Table stores only accept plain 16-bit PCM; use `transcoded`
to convert other formats.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vocalog.functions import wav
from vocalog.functions.wav import Decoder, Sound, decode
from vocalog.operators.changes import digest
from vocalog.operators.joins import (
    SALT_COLUMN,
    SizedTable,
    lookup_join,
    measured,
    get_rows_per_salt,
)
from vocalog.operators.layout import repartition_if_small
from vocalog.session import materialize_and_sum
from vocalog.sources.files import Folder

AudioSource = DataFrame | Folder

# Approximate size of a row with audio, relative to an annotation row.
_AUDIO_ROW_WEIGHT = 200


def fetch_payloads(
    df: DataFrame, path: Column, store: AudioSource, spread_by: Column | str
) -> DataFrame:
    """Add `payload`, the store's content at each row's path, to rows that do not contain audio yet.

    Files in a folder are opened by the task that needs them. A table is shuffled once, with unreferenced
    recordings filtered out first if the requested paths can be broadcast. Rows are small until the audio is
    attached, so Spark would create oversized partitions, especially when many rows reference the same file.
    The partition count is therefore derived from the row count.
    """
    requests, n_rows = materialize_and_sum(df.withColumn("_path", path), lit(1))
    rows_per_partition = max(1, get_rows_per_salt(df) // _AUDIO_ROW_WEIGHT)
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // rows_per_partition
    )
    if isinstance(store, Folder):
        return (
            requests.repartition(n_partitions, spread_by)
            .withColumn("payload", store.content(col("_path")))
            .drop("_path")
        )

    salt_counts = measured(
        requests.groupBy("_path").agg(
            ceil(count("*") / rows_per_partition).alias("_n_copies")
        )
    )
    file_salt = explode(sequence(lit(0), coalesce("_n_copies", lit(1)) - 1))
    files = store.select(col("path").alias("_path"), "content")
    if salt_counts.fits:
        files_with_counts = lookup_join(
            files, salt_counts, ["_path"], "inner", spread_by=None
        )
    else:
        files_with_counts = _replicate_hot_files(
            files, measured(salt_counts.rows.where("_n_copies > 1"))
        )
    salted_files = files_with_counts.select(
        "_path", file_salt.alias(SALT_COLUMN), col("content").alias("payload")
    )
    request_salt = pmod(xxhash64(spread_by), coalesce("_n_copies", lit(n_partitions)))
    salted_requests = (
        lookup_join(requests, salt_counts, ["_path"], spread_by=spread_by)
        .withColumn(SALT_COLUMN, request_salt)
        .drop("_n_copies")
    )
    join_keys = ["_path", SALT_COLUMN]
    left, right = (
        side.repartition(n_partitions, *join_keys)
        for side in (salted_requests, salted_files)
    )
    # Build the hash table on the small side so the recordings are streamed without a sort or broadcast.
    return left.hint("shuffle_hash").join(right, join_keys, "left").drop(*join_keys)


def _replicate_hot_files(files: DataFrame, hot_paths: SizedTable) -> DataFrame:
    if not hot_paths.n_bytes:
        return files.withColumn("_n_copies", lit(1).cast("long"))
    return lookup_join(files, hot_paths, ["_path"], spread_by=None)


def split_by_payload_source(
    clips: DataFrame, store: AudioSource
) -> tuple[DataFrame, DataFrame]:
    """Add `payload` and its `source` ('bytes', 'path' or 'none'), and return the clips as two DataFrames.

    The first needs no store lookup and keeps its original partitioning. Only the second is joined.
    """
    content = col("audio.bytes")
    path = col("audio.path")
    needs_store = content.isNull() & path.isNotNull()
    embedded = clips.where(~needs_store).withColumns(
        {
            "payload": content,
            "source": when(content.isNotNull(), "bytes").otherwise("none"),
        }
    )
    fetched = fetch_payloads(clips.where(needs_store), path, store, spread_by="clip_id")
    return embedded, fetched.withColumn(
        "source", when(isnotnull("payload"), "path").otherwise("none")
    )


def with_payload(clips: DataFrame, store: AudioSource) -> DataFrame:
    embedded, fetched = split_by_payload_source(clips, store)
    return embedded.unionByName(fetched)


def prepare_model_inputs(
    clips: DataFrame, store: AudioSource, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `clip_id`, the `keep` columns and `payload` of readable clips, partitioned for expensive per-clip work."""
    repartitioned = repartition_if_small(
        clips.select("clip_id", *keep, "audio"), "clip_id"
    )
    return (
        load_payloads_with_layouts(repartitioned, store, keep)
        .where(isnotnull("layout"))
        .drop("layout")
    )


def load_payloads_with_layouts(
    clips: DataFrame, store: AudioSource, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `clip_id`, the `keep` columns, `payload` and its WAV `layout`, which is null if unreadable."""
    payloads = with_payload(clips.select("clip_id", *keep, "audio"), store).drop(
        "audio", "source"
    )
    # Exploding a single-element array stops Catalyst from inlining the large expression into every filter on its result.
    return payloads.withColumn(
        "layout", explode_outer(array(parse_supported_layout(store, "payload")))
    )


def parse_supported_layout(store: AudioSource | None, column: str) -> Column:
    """Parse the WAV layout of a binary column, or return null if the store does not support its encoding."""
    return wav.wav_layout(column, pcm16_only=not isinstance(store, Folder))


def transcoded(
    clips: DataFrame, store: AudioSource, decoder: Decoder | None = None
) -> DataFrame:
    """Embed each clip's payload as plain 16-bit PCM and add `audio_status`: 'ok', 'transcoded' or 'unreadable'.

    Other WAV encodings, and other formats that `decoder` can read, are converted to mono at their original sample rate.
    Unreadable payloads are left unchanged. So are those already in plain 16-bit PCM, which never leave the JVM.
    """

    @arrow_udf("binary")
    def to_pcm16(contents: pa.Array) -> pa.Array:
        sounds = (decode(content.as_py(), decoder) for content in contents)
        return pa.array([sound and wav.encode(sound) for sound in sounds], pa.binary())

    payloads = with_payload(clips, store).withColumn(
        "_plain", isnotnull(wav.wav_layout("payload", pcm16_only=True))
    )
    converted = payloads.withColumn(
        "_new", to_pcm16(when(~col("_plain"), col("payload")))
    )
    status = (
        when(col("_plain"), "ok")
        .when(isnotnull("_new"), "transcoded")
        .otherwise("unreadable")
    )
    audio = col("audio").withField("bytes", coalesce("_new", "payload"))
    return converted.withColumns({"audio": audio, "audio_status": status}).drop(
        "payload", "_plain", "_new"
    )


def with_audio_version(
    clips: DataFrame, store: AudioSource, output_col: str
) -> DataFrame:
    """Replace `audio` with a digest that changes with the payload, including when a referenced file is added or deleted.

    Files in a folder are not opened; changes are detected by size and modification time. No audio is shuffled.
    """
    content = col("audio.bytes")
    path = col("audio.path")
    metadata = clips.withColumns(
        {output_col: digest(content), "_path": when(content.isNull(), path)}
    ).drop("audio")
    if isinstance(store, Folder):
        resolved = metadata.withColumn("_file", store.version(col("_path")))
    else:
        files = store.select(
            col("path").alias("_path"), digest("content").alias("_file")
        )
        resolved = lookup_join(metadata, files, ["_path"], spread_by="clip_id")
    return resolved.withColumn(output_col, digest(output_col, "_path", "_file")).drop(
        "_path", "_file"
    )


def inspect_audio(
    clips: DataFrame, store: AudioSource, empty_is_absent: bool = False
) -> DataFrame:
    """Replace `audio` with its `source`, `status`, `sample_rate`, `channels`, `n_frames` and `duration`.

    For folder stores, only file headers are read. Table stores are reduced to WAV layouts before the join. With
    `empty_is_absent`, empty bytes fall back to the path and an empty path is treated as missing.
    """
    content = col("audio.bytes")
    path = col("audio.path")
    min_length = 1 if empty_is_absent else 0
    source = when(length(content) >= min_length, "bytes").when(
        length(path) >= min_length, "path"
    )
    metadata = clips.withColumns(
        {
            "source": source.otherwise("none"),
            "_own": parse_supported_layout(store, "audio.bytes"),
        }
    )
    source = col("source")
    metadata = metadata.withColumn("_path", when(source == "path", path)).drop("audio")
    if isinstance(store, Folder):
        resolved = metadata.withColumn("_file", store.layout(col("_path")))
    else:
        file_info = struct(parse_supported_layout(store, "content").alias("layout"))
        files = store.select(col("path").alias("_path"), file_info.alias("_file"))
        resolved = lookup_join(metadata, files, ["_path"], spread_by="clip_id")
    layout = when(source == "bytes", col("_own")).otherwise(col("_file.layout"))
    status = (
        when(source == "none", "no_audio")
        .when((source == "path") & isnull("_file"), "file_absent")
        .when(layout.isNotNull(), "ok")
        .otherwise("unreadable")
    )
    layout_columns = {
        name: layout[name] for name in ("sample_rate", "channels", "n_frames")
    }
    inspected = resolved.withColumns(
        {"status": status, **layout_columns, "duration": wav.duration(layout)}
    )
    return inspected.drop("_path", "_own", "_file")


def map_audio(
    clips: DataFrame,
    measure: Callable[..., Sequence[dict | None]],
    schema: str,
    *,
    keep: Callable[[dict], bool] | None = None,
    setup: Callable[[], Any] | None = None,
    batch_size: int = 32,
    **kwargs: Any,
) -> DataFrame:
    """Apply `measure` to batches of decoded audio and add its results as the columns defined by `schema`.

    `clips` must have a `payload` column. Unreadable clips are dropped, and the input audio is not included in
    the output. `measure(sounds, **kwargs)` returns one dict per sound, or None to drop that clip.
    `keep` is a filter predicate on those dicts. `setup` runs once per task, for example to load a model, and its
    result is passed to `measure` as `model`.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    result_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(result_schema))
    input_df = clips.drop("audio", *result_schema.names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        measure_kwargs = None
        # Results can be much larger than the input audio, so yield them after each call to `measure`.
        for batch in (
            records[offset : offset + batch_size]
            for records in batches
            for offset in range(0, len(records), batch_size)
        ):
            if measure_kwargs is None:
                measure_kwargs = {**kwargs, "model": setup()} if setup else kwargs
            results_by_index = {}
            sounds = {
                i: sound
                for i, sound in enumerate(map(decode, batch["payload"].to_pylist()))
                if sound
            }
            results = measure(list(sounds.values()), **measure_kwargs) if sounds else []
            for i, result in zip(sounds, results, strict=True):
                if result is not None and (keep is None or keep(result)):
                    results_by_index[i] = result
            passthrough = batch.drop_columns("payload").take(
                pa.array(list(results_by_index), pa.int64())
            )
            result_columns = pa.array(
                list(results_by_index.values()), result_type
            ).flatten()
            yield pa.record_batch(
                passthrough.columns + result_columns,
                names=passthrough.column_names + result_schema.names,
            )

    return input_df.mapInArrow(
        process_partition,
        StructType(input_df.drop("payload").schema.fields + result_schema.fields),
    )


def encode_audio_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode sample arrays at each row's `sample_rate` as audio structs with WAV bytes and a file name."""

    @arrow_udf("binary")
    def to_wav(signals: pa.Array, rates: pa.Array) -> pa.Array:
        sounds = (
            Sound(signal.values.to_numpy(), rate.as_py())
            for signal, rate in zip(signals, rates)
        )
        return pa.array([wav.encode(sound) for sound in sounds], pa.binary())

    return df.withColumns(
        {
            name: struct(
                to_wav(name, "sample_rate").alias("bytes"),
                format_string(f"%d_{name}.wav", "clip_id").alias("path"),
            )
            for name in columns
        }
    )
