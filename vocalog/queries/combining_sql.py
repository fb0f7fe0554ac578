"""DuckDB reference SQL for `queries.combining`."""

from vocalog.queries import sql_parts as parts

ATTACHED_FILE_NAMES = """
SELECT c.audio.path AS file_name, shard, row_no, t.clip_id AS scored_clip_id, t.sample_id, pesq
FROM clips c FULL JOIN (SELECT DISTINCT * FROM clip_tracks) t USING (shard, row_no)
WHERE shard IN (SELECT shard FROM clips INTERSECT SELECT shard FROM clip_tracks)
"""

MERGED_CLIPS = """
SELECT clip_id, corpus, split, c.sample_id, t.sample_id AS metadata_sample_id, transcription,
       octet_length(audio.bytes) AS n_bytes, stoi, sdr, pesq
FROM clips c JOIN (SELECT DISTINCT * FROM clip_tracks) t USING (clip_id)
WHERE c.sample_id IS NOT DISTINCT FROM t.sample_id
"""

MERGE_VIOLATIONS = """
SELECT clip_id,
       CASE WHEN t.shard IS NULL THEN 'no_metadata' WHEN c.shard IS NULL THEN 'no_clip'
            WHEN c.sample_id IS DISTINCT FROM t.sample_id THEN 'id_differs' END AS problem,
       split, c.sample_id, t.sample_id AS metadata_sample_id
FROM clips c FULL JOIN (SELECT DISTINCT * FROM clip_tracks) t USING (clip_id)
WHERE problem IS NOT NULL
"""


def _roster_genders_sql(folder: str, fields: str, n_fields: int) -> str:
    return f"""
    WITH listed AS (
        SELECT ltrim(f[1], '0') AS number, IF(f[2] = 'M', 'male', 'female') AS gender
        FROM (SELECT *, {fields} AS f FROM text_lines WHERE starts_with(path, '{folder}') AND line_no > 1)
        WHERE len(f) <= {n_fields} AND regexp_full_match(f[1], '[0-9]+')
        QUALIFY row_number() OVER (PARTITION BY number ORDER BY path DESC, line_no DESC) = 1
    )
    SELECT clip_id, split, speaker_id, gender
    FROM clips LEFT JOIN listed ON number = IF(regexp_full_match(speaker_id, '[0-9]+'), ltrim(speaker_id, '0'), NULL)
    """


PIPED_ROSTER_GENDERS = _roster_genders_sql(
    "rosters_piped/",
    "list_transform(string_split(line, '|'), lambda field: trim(field, ' '))",
    5,
)

TABBED_ROSTER_GENDERS = _roster_genders_sql(
    "rosters_tabbed/", "string_split(line, chr(9))", 4
)

UNIONED_CORPORA = """
SELECT * REPLACE (IF(regexp_full_match(speaker_id, '[0-9]{1,18}'), try_cast(speaker_id AS BIGINT), NULL) AS speaker_id)
FROM (
    SELECT file_name, 'utterances' AS source, utt_id AS row_id, corpus, split, sample_id, speaker_id, gender, text, snr
    FROM utterances
    UNION ALL
    SELECT audio.path, 'clips', clip_id, corpus, split, sample_id, speaker_id, NULL, transcription, NULL FROM clips
)
"""

SPEAKER_SHARD_NAMES = """
SELECT shard, new_name, renamed, count(*) OVER (PARTITION BY new_name) > 1 AS collides, n_rows
FROM (
    SELECT *, string_split(shard[:-9], '_') AS pieces, len(pieces) >= 3 AS renamed,
           IF(renamed, pieces[-1] || '_' || pieces[1] || '.parquet', shard) AS new_name
    FROM (SELECT shard, count(*) AS n_rows FROM utterances WHERE corpus = 'studiovoices' GROUP BY shard)
)
"""

CURRENT_ANNOTATIONS = """
SELECT corpus, sample_id, utt_id, annotated_at, snr, c50, speaking_rate FROM utterances
WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY corpus, sample_id ORDER BY annotated_at DESC, utt_id DESC) = 1
"""

STORED_AUDIO_WITH_SETS = f"""
SELECT clip_id, corpus, split, sha256(payload) AS sha256,
       CASE WHEN t.clip_id IS NULL THEN 'absent' WHEN c.sample_id IS NOT DISTINCT FROM t.sample_id THEN 'merged'
            ELSE 'id_mismatch' END AS scores,
       IF(scores = 'merged', stoi, NULL) AS stoi, IF(scores = 'merged', sdr, NULL) AS si_sdr,
       IF(scores = 'merged', pesq, NULL) AS pesq, coalesce(seconds, 0) AS speech_duration
FROM ({parts.PAYLOADS}) c
LEFT JOIN (SELECT DISTINCT * FROM clip_tracks) t USING (clip_id)
LEFT JOIN (SELECT clip_id, sum(seg_end - seg_start) AS seconds FROM (SELECT DISTINCT * FROM voice_segments) GROUP BY 1)
    USING (clip_id)
"""

STORED_AUDIO_WITH_SPEECH = f"""
SELECT clip_id, split, sha256(payload) AS sha256, IF(speech_duration IS NULL, 'absent', 'merged') AS speech,
       speech_duration
FROM ({parts.PAYLOADS})
LEFT JOIN (
    SELECT clip_id, sum(seg_end - seg_start) AS speech_duration FROM (SELECT DISTINCT * FROM voice_segments) GROUP BY 1
) USING (clip_id)
"""
