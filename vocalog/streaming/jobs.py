"""Streaming jobs. Each processes the available files and returns its main table, or keeps running if `every` is set.

Rows can arrive weeks late, and an event-time watermark would silently drop them, so only `aggregate_hourly_totals`
sets a watermark by default, on arrival time. Other state grows only with the number of speakers or hours. The two jobs
that must track every ID keep their state off-heap in RocksDB, unless the session configures another state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from vocalog.functions import paths, wav
from vocalog.functions.numbers import present, integer_divide, total
from vocalog.measures import NOISE, ROW_COLUMNS, BinningScheme
from vocalog.operators.cleaning import NON_NULL_COLUMNS, is_complete
from vocalog.operators.columns import require_columns
from vocalog.operators.request_log import compute_hourly_health
from vocalog.operators.speakers import first_non_null, pitch_label
from vocalog.operators.statistics import compute_measure_statistics
from vocalog.operators.tagging import PITCH_INPUTS, keyword, label_measures
from vocalog.session import defaults
from vocalog.streaming.tables import (
    AppendTable,
    KeyedTable,
    run_streams,
    deduplicate_stream,
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER
}


def tag_utterances(
    rows: DataFrame, scheme: BinningScheme, output: str, every: str | None = None
) -> DataFrame:
    """Tag complete rows using saved bin edges and append them to `tagged`. Incomplete rows go to `dropped`."""
    require_columns(
        rows, ["split", *(measure.column for measure in scheme.measures)], "Tagging"
    )
    complete = is_complete(rows)
    tagged_table = AppendTable(
        label_measures(rows.filter(complete), scheme), f"{output}/tagged", by=["split"]
    )
    run_streams(
        [tagged_table, AppendTable(rows.filter(~complete), f"{output}/dropped")], every
    )
    return tagged_table.read()


def count_noise_labels(
    rows: DataFrame,
    scheme: BinningScheme,
    output: str,
    max_delay_hours: int = 2,
    every: str | None = None,
) -> DataFrame:
    """Maintain noise label `counts` per hour and corpus. Rows that arrive too late or lack a timestamp go to `late`."""
    require_columns(
        rows,
        ["corpus", NOISE.column, "annotated_at", "received_at"],
        "Counting noise keywords",
    )
    delay_micros = unix_micros("received_at") - unix_micros("annotated_at")
    is_late = coalesce(delay_micros > max_delay_hours * 3600 * 10**6, lit(True))
    counts_df = (
        rows.filter(~is_late & isnotnull(NOISE.column))
        .groupBy(
            window("annotated_at", "1 hour"),
            "corpus",
            keyword(NOISE, scheme).alias("noise"),
        )
        .agg(count("*").alias("n_rows"))
        .select(col("window.start").alias("hour_start"), "corpus", "noise", "n_rows")
    )
    counts_table = KeyedTable(
        counts_df, f"{output}/counts", ["hour_start", "corpus", "noise"]
    )
    run_streams(
        [counts_table, AppendTable(rows.filter(is_late), f"{output}/late")], every
    )
    return counts_table.read()


def aggregate_hourly_totals(
    rows: DataFrame, output: str, wait_hours: int = 2, every: str | None = None
) -> DataFrame:
    """Append per-corpus `totals` for each UTC hour once, when a row arrives `wait_hours` after the window ends.

    Rows are windowed by the earlier of `annotated_at` and `received_at`. A row that arrives after its window has closed
    counts toward `n_late` in its arrival hour instead. `n_rows` counts on-time rows; `n_incomplete` of them lack noise
    or reverberation, and `speech_seconds` sums all on-time speech. A window's state is evicted once it is emitted.
    Files must arrive in `received_at` order; the result is then independent of micro-batch boundaries.
    """
    required_columns = [
        "corpus",
        "annotated_at",
        "received_at",
        "speech_duration",
        *NON_NULL_COLUMNS,
    ]
    require_columns(rows, required_columns, "Closing hours")
    if wait_hours < 0:
        raise ValueError("wait_hours must not be negative")
    received_at = col("received_at")
    event_time = least("annotated_at", "received_at")
    is_late = (
        floor(unix_seconds(received_at) / 3600) - floor(unix_seconds(event_time) / 3600)
        > wait_hours
    )

    def make_event(timestamp: Column, late_flag: Column) -> Column:
        return struct(timestamp.alias("time"), late_flag.cast("boolean").alias("late"))

    # The watermark tracks the windowed column, so each row also emits an uncounted heartbeat event to advance it.
    events = array(
        make_event(when(is_late, received_at).otherwise(event_time), is_late),
        make_event(received_at, lit(None)),
    )
    events_df = rows.select(
        "corpus", "speech_duration", is_complete(rows).alias("complete"), inline(events)
    )
    is_on_time = ~col("late")
    hourly_df = (
        events_df.withWatermark("time", f"{wait_hours} hours")
        .groupBy(window("time", "1 hour"), "corpus")
        .agg(
            count_if(is_on_time).alias("n_rows"),
            count_if(is_on_time & ~col("complete")).alias("n_incomplete"),
            total(when(is_on_time, col("speech_duration"))).alias("speech_seconds"),
            count_if("late").alias("n_late"),
        )
    )
    totals_df = hourly_df.filter("n_rows + n_late > 0").select(
        col("window.start").alias("hour_start"), *hourly_df.columns[1:]
    )
    totals_table = AppendTable(totals_df, f"{output}/totals")
    run_streams([totals_table], every)
    return totals_table.read()


def track_speaker_pitch(
    rows: DataFrame, scheme: BinningScheme, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each speaker's gender, mean pitch and pitch label in `speakers`."""
    order_columns = ["utt_id"] if "utt_id" in rows.columns else ["shard", "row_no"]
    require_columns(rows, [*PITCH_INPUTS, *order_columns], "Tracking pitch")
    pitch = present("utterance_pitch_mean")
    stats_df = (
        rows.filter(isnotnull("speaker_id"))
        .withColumn(
            "_order",
            struct(*order_columns) if len(order_columns) > 1 else col("utt_id"),
        )
        .groupBy("speaker_id")
        .agg(
            first_non_null(col("gender"), "_order").alias("gender"),
            count(pitch).alias("n_values"),
            avg(pitch).alias("mean_pitch"),
        )
    )
    speakers_table = KeyedTable(
        stats_df.withColumn("pitch", pitch_label(scheme)),
        f"{output}/speakers",
        ["speaker_id"],
    )
    run_streams([speakers_table], every)
    return speakers_table.read()


def track_measures(rows: DataFrame, output: str, every: str | None = None) -> DataFrame:
    """Maintain running `statistics` per corpus for every measure column in the input."""
    measures = [name for name in ROW_COLUMNS if name in rows.columns]
    require_columns(rows, ["corpus", *(measures or ROW_COLUMNS)], "Tracking measures")
    stats_df = compute_measure_statistics(rows, measures, ["corpus"])
    stats_table = KeyedTable(stats_df, f"{output}/statistics", ["corpus", "measure"])
    run_streams([stats_table], every)
    return stats_table.read()


def join_clips_with_scores(
    clips_df: DataFrame,
    scores_df: DataFrame,
    output: str,
    max_wait_hours: int = 24,
    max_disorder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join clips with scores produced within `max_wait_hours` of arrival and append them, without audio, to `pairs`.

    Set `max_disorder` (such as '30 days') if neither stream is ever out of order by more than that.
    It is used as the watermark delay, which lets Spark evict older state.
    """
    require_columns(clips_df, ["clip_id", "received_at"], "Pairing clips")
    require_columns(
        scores_df, ["clip_id", "stoi", "sdr", "pesq", "scored_at"], "Pairing scores"
    )
    clips_df = clips_df.drop("audio", "stoi", "si_sdr", "pesq", "scored_at")
    scores_df = scores_df.selectExpr(
        "clip_id AS scored_id", "stoi", "sdr AS si_sdr", "pesq", "scored_at"
    )
    if max_disorder:
        clips_df = clips_df.withWatermark("received_at", max_disorder)
        scores_df = scores_df.withWatermark("scored_at", max_disorder)
    time_bound = expr(
        f"scored_at >= received_at AND scored_at <= received_at + INTERVAL {max_wait_hours + 1} HOURS"
    )
    wait_micros = unix_micros("scored_at") - unix_micros("received_at")
    joined_df = (
        clips_df.join(
            deduplicate_stream(scores_df, ["scored_id", "scored_at"]),
            expr("clip_id = scored_id") & time_bound,
        )
        # Interval arithmetic is affected by DST in the session time zone, so apply the exact limit to epoch times.
        .filter(wait_micros <= max_wait_hours * 3600 * 10**6)
        .withColumn("wait_seconds", integer_divide(wait_micros, 10**6))
        .drop("scored_id", "received_at", "scored_at")
    )
    pairs_table = AppendTable(joined_df, f"{output}/pairs")
    with defaults(clips_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        run_streams([pairs_table], every)
    return pairs_table.read()


def ingest_recordings(
    files: DataFrame,
    output: str,
    folder: str = "waves/",
    every: str | None = None,
    pcm16_only: bool = True,
) -> DataFrame:
    """Append incoming WAV files to `recordings` and maintain per-speaker `totals`.

    Unreadable files are quarantined in `status=unreadable`. Totals are computed from the table's metadata columns,
    so the audio is read only once. If `pcm16_only` is False, all of `wav.ENCODINGS` count as readable.
    """
    layout = col("layout")
    recordings_df = (
        files.withColumn(
            "speaker_id", paths.extract_speaker_from_path(col("path"), folder)
        )
        .filter(col("path").startswith(folder) & isnotnull("speaker_id"))
        .withColumn("layout", wav.wav_layout("content", pcm16_only))
        .select(
            struct(col("content").alias("bytes"), "path").alias("audio"),
            "modified_at",
            wav.duration(layout).alias("seconds"),
            when(layout.isNotNull(), "readable")
            .otherwise("unreadable")
            .alias("status"),
            "speaker_id",
        )
    )
    recordings_table = AppendTable(
        recordings_df, f"{output}/recordings", by=["status", "speaker_id"]
    )

    def build_totals_table() -> KeyedTable:
        totals_df = (
            recordings_table.read_stream()
            .groupBy("speaker_id")
            .agg(
                count("seconds").alias("n_readable"),
                count_if(isnull("seconds")).alias("n_unreadable"),
                total("seconds").alias("seconds"),
                F.max("modified_at").alias("last_modified"),
            )
        )
        return KeyedTable(totals_df, f"{output}/totals", ["speaker_id"])

    run_streams([recordings_table], every, then=build_totals_table)
    return build_totals_table().read()


def watch_generation(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain `health` metrics per hour and backend for a description generation run."""
    required_columns = [
        "request_id",
        "sent_at",
        "backend",
        "status",
        "attempt",
        "latency_ms",
    ]
    require_columns(log, required_columns, "Watching generation")
    health_df = compute_hourly_health(
        deduplicate_stream(log.select(*required_columns), ["request_id"])
    )
    health_table = KeyedTable(health_df, f"{output}/health", ["hour_start", "backend"])
    with defaults(log.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        run_streams([health_table], every)
    return health_table.read()
