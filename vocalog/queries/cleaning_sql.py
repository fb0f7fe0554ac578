"""DuckDB reference SQL for `queries.cleaning`."""

from vocalog.queries import sql_parts as parts

_DOUBLE_COLUMNS = "utterance_pitch_mean utterance_pitch_std snr c50 speech_duration speaking_rate stoi si_sdr pesq"
_IS_EXCLUDED_SPEAKER = "coalesce(regexp_full_match(speaker_id, '0*(1734|2074|2262|3546|3793|4455|6032|8097|8295)'), false)"
_IS_BLOCKLISTED_SAMPLE = f"""coalesce(sample_id IN (
    SELECT string_split({parts.base_name(parts.strip_whitespace("line"))}, '.')[1] FROM text_lines
    WHERE starts_with(path, 'lists/') AND contains({parts.base_name("path")}, 'bad_sample')
), false)"""

COMPLETE_ROWS = f"SELECT utt_id, shard, row_no, file_name, snr, c50 FROM utterances WHERE {parts.IS_COMPLETE}"

INCOMPLETE_ROWS = f"""
SELECT utt_id, shard, row_no, file_name,
       concat_ws(',', IF({parts.present("snr")} IS NULL, 'snr', NULL),
                      IF({parts.present("c50")} IS NULL, 'c50', NULL)) AS lacking
FROM utterances WHERE NOT {parts.IS_COMPLETE}
"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT shard, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER (isnan({column})) AS n_nan, count(*) FILTER ({parts.IS_COMPLETE}) AS n_rows_after,
           count(*) FILTER ({parts.IS_COMPLETE} AND {parts.present(column)} IS NULL) AS n_missing_after
    FROM utterances GROUP BY shard""" for column in _DOUBLE_COLUMNS.split())

ORPHAN_FILES = rf"""
WITH named AS (
    SELECT 'audio_outputs/' || {parts.base_name("file_name")} AS path, {parts.IS_COMPLETE} AS complete
    FROM utterances WHERE file_name IS NOT NULL
)
SELECT DISTINCT path, size_bytes, IF(path IN (SELECT path FROM named), 'row_dropped', 'never_named') AS reason
FROM wav_listing
WHERE regexp_full_match(path, 'audio_outputs/[^/]*\.wav') AND path NOT IN (SELECT path FROM named WHERE complete)
"""

GOOD_SAMPLES = f"""
SELECT utt_id, corpus, split, sample_id, speaker_id FROM utterances WHERE NOT {_IS_EXCLUDED_SPEAKER} AND NOT {_IS_BLOCKLISTED_SAMPLE}
"""

CLEAN_RECORDINGS = f"""
SELECT utt_id, corpus, split, speaker_id, snr, c50 FROM utterances
WHERE {parts.IS_COMPLETE} AND snr >= 50 AND c50 >= 55
"""

CLEANING_LOSSES = f"""
SELECT corpus, split,
       CASE WHEN {_IS_EXCLUDED_SPEAKER} THEN 'excluded_speaker' WHEN {_IS_BLOCKLISTED_SAMPLE} THEN 'bad_sample'
            WHEN NOT {parts.IS_COMPLETE} THEN 'incomplete'
            WHEN file_name IS NOT NULL
             AND 'audio_outputs/' || {parts.base_name("file_name")} NOT IN (SELECT path FROM wav_listing)
            THEN 'audio_lost' ELSE 'kept' END AS outcome,
       count(*) AS n_rows, coalesce(sum({parts.present("speech_duration")}), 0) / 3600 AS hours
FROM utterances GROUP BY 1, 2, 3
"""

MISSING_COLUMNS = """
WITH modes(mode, extra) AS (VALUES
    ('legacy', ['snr', 'gender', 'speaker_id', 'utterance_pitch_mean']), ('legacy_single', ['snr']),
    ('new', ['si_sdr', 'gender', 'speaker_id', 'utterance_pitch_mean']), ('new_single', ['si_sdr'])
), needs AS (SELECT mode, unnest(['c50', 'speaking_rate', 'utterance_pitch_std'] || extra) AS name FROM modes),
filled AS (
    UNPIVOT (SELECT shard, count(COLUMNS(* EXCLUDE (shard))) FROM utterances GROUP BY shard)
    ON COLUMNS(* EXCLUDE (shard)) INTO NAME name VALUE n
)
SELECT shard, mode, coalesce(string_agg(name, ',' ORDER BY name) FILTER (n = 0), '') AS lacking,
       min(n) > 0 AS ready
FROM filled JOIN needs USING (name) GROUP BY shard, mode
"""
