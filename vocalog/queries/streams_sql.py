"""DuckDB SQL that reproduces the final results of the queries in `queries.streams`."""

from vocalog.queries import sql_parts as parts
from vocalog.queries.recordings_sql import RECORDINGS


def _truncate_to_hour(timestamp: str) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


TAGGED_COMPLETE_ROWS = f"SELECT utt_id, split, {parts.saved_keywords('v2')} FROM utterances u WHERE {parts.IS_COMPLETE}"

HOURLY_NOISE_COUNTS = f"""
SELECT hour_start, corpus, noise, count(*) AS n_rows
FROM (SELECT {_truncate_to_hour("annotated_at")} AS hour_start, corpus, {parts.saved_keywords("v2", 2)} FROM utterances u
      WHERE epoch_us(received_at) - epoch_us(annotated_at) <= 7200000000)
WHERE noise IS NOT NULL GROUP BY ALL
"""

CLOSED_HOUR_TOTALS = f"""
WITH placed AS (
    SELECT *, {_truncate_to_hour("least(annotated_at, received_at)")} AS own, received_at >= own + INTERVAL 3 HOUR AS late,
           IF(late, {_truncate_to_hour("received_at")}, own) AS hour_start
    FROM utterances
)
SELECT hour_start, corpus, count(*) FILTER (NOT late) AS n_rows,
       count(*) FILTER (NOT late AND NOT {parts.IS_COMPLETE}) AS n_incomplete,
       coalesce(sum({parts.present("speech_duration")}) FILTER (NOT late), 0) AS speech_seconds,
       count(*) FILTER (late) AS n_late
FROM placed WHERE hour_start + INTERVAL 3 HOUR <= (SELECT max(received_at) FROM utterances) GROUP BY ALL
"""

CURRENT_SPEAKER_PITCH = f"SELECT speaker_id, gender, n_values, mean_pitch, pitch FROM ({parts.saved_pitch('v2')})"

MEASURE_STATISTICS = f"""
SELECT corpus, measure, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_pop(value) AS std, min(value) AS minimum, max(value) AS maximum
FROM ({parts.unpivot_measures()}) GROUP BY corpus, measure
"""

SCORED_CLIPS = """
SELECT DISTINCT clip_id, corpus, transcription, stoi, sdr AS si_sdr, pesq,
       (epoch_us(scored_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM clips JOIN clip_tracks USING (clip_id)
WHERE epoch_us(scored_at) - epoch_us(received_at) BETWEEN 0 AND 86400000000
"""

SPEAKER_TOTALS = f"""
SELECT speaker_id, count(duration) AS n_readable, count(*) - count(duration) AS n_unreadable,
       coalesce(sum(duration), 0) AS seconds, max(modified_at) AS last_modified
FROM ({RECORDINGS}) LEFT JOIN ({parts.readable_wavs(RECORDINGS, "path", "content")}) USING (path)
GROUP BY speaker_id
"""

GENERATION_HEALTH = f"""
SELECT {_truncate_to_hour("sent_at")} AS hour_start, backend, count(*) AS n_requests, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (attempt >= 5 AND status <> 'ok') AS n_given_up,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM llm_replies) GROUP BY ALL
"""
