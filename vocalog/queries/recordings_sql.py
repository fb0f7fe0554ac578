"""DuckDB SQL equivalents of the queries in `queries.recordings`."""

from vocalog.queries import sql_parts as parts

RECORDINGS = r"""
SELECT *, string_split(path, '/')[2] AS speaker_id FROM audio_files
WHERE regexp_full_match(path, '(?s)waves/[^/]+/.*\.wav')
"""

_TRANSCRIPT_LINES = f"""
SELECT path, line_no, bare, IF(cut > 0, bare[:cut - 1], NULL) AS recording_id,
       IF(cut > 0, bare[cut + 1:], NULL) AS text,
       row_number() OVER (PARTITION BY recording_id ORDER BY path DESC, line_no DESC) = 1 AS is_last
FROM (SELECT *, {parts.strip_whitespace("line")} AS bare, instr(bare, ' ') AS cut
      FROM text_lines WHERE starts_with(path, 'transcripts/'))
"""

SPEAKER_TABLES = f"""
SELECT r.path AS audio_path, speaker_id, {parts.base_name("r.path")} AS file_name,
       coalesce(text, '') AS transcription, lower(transcription) AS transcription_normalised, n_frames
FROM ({RECORDINGS}) r JOIN ({parts.readable_wavs(RECORDINGS, "path", "content")}) w ON w.path = r.path
LEFT JOIN ({_TRANSCRIPT_LINES}) t ON is_last AND recording_id || '.wav' = {parts.base_name("r.path")}
"""

TRANSCRIPT_LINE_STATUS = f"""
SELECT path, line_no, recording_id, text,
       CASE WHEN bare = '' THEN 'blank' WHEN text IS NULL THEN 'malformed' WHEN NOT is_last THEN 'overridden'
            WHEN recording_id || '.wav' IN (
                SELECT {parts.base_name("path")} FROM audio_files WHERE starts_with(path, 'waves/')
            ) THEN 'used' ELSE 'unmatched' END AS status
FROM ({_TRANSCRIPT_LINES})
"""

MANIFEST_RECORDS = """
WITH records AS (
    SELECT path AS manifest, line_no, list_transform([m.audio, m.transcript], lambda f:
               nullif(IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM (SELECT *, regexp_extract(line, '^(("(?:[^"]|"")*"|[^",][^,]*|)(?:,("(?:[^"]|"")*"|[^",][^,]*|))?)$',
                                   ['whole', 'audio', 'transcript']) AS m
          FROM text_lines WHERE starts_with(path, 'manifests/') AND line_no > 1)
    WHERE m.whole <> ''
)
SELECT manifest, line_no, fields[1] AS audio_path, fields[2] AS transcript, octet_length(content) AS n_bytes
FROM records LEFT JOIN audio_files ON path = fields[1]
"""

_RESOLVED_AUDIO = """
SELECT clip_id, f.path IS NOT NULL AS found,
       CASE WHEN octet_length(c.audio.bytes) > 0 THEN 'bytes' WHEN c.audio.path <> '' THEN 'path'
            ELSE 'none' END AS source,
       CASE source WHEN 'bytes' THEN c.audio.bytes WHEN 'path' THEN f.content END AS content
FROM clips c LEFT JOIN audio_files f ON f.path = c.audio.path
"""
AUDIO_DURATIONS = f"""
SELECT clip_id, source,
       CASE WHEN source = 'none' THEN 'no_audio' WHEN source = 'path' AND NOT found THEN 'file_absent'
            WHEN duration IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       sample_rate, channels, n_frames, duration
FROM ({_RESOLVED_AUDIO}) LEFT JOIN ({parts.readable_wavs(_RESOLVED_AUDIO, "clip_id", "content")}) USING (clip_id)
"""

EXPORTED_FILES = f"""
SELECT file_name, clip_id, shard, row_no, source, octet_length(payload) AS n_bytes, sha256(payload) AS sha256
FROM ({parts.PAYLOADS})
"""

PREVIEW_FILES = rf"""
WITH heads AS (
    SELECT *, {parts.base_name("audio.path")} AS name, regexp_extract(ltrim(name, '.'), '\.[^.]*$') AS ending
    FROM ({parts.PAYLOADS}) QUALIFY row_number() OVER (PARTITION BY shard ORDER BY row_no) <= 10
), named AS (
    SELECT clip_id, shard, row_no,
           CASE WHEN coalesce(audio.path, '') = '' THEN 'audio_' || row_no || '.wav'
                WHEN lower(ending) = '.wav' THEN name
                ELSE left(name, length(name) - length(ending)) || '.wav' END AS file_name,
           octet_length(payload) AS n_bytes
    FROM heads
)
SELECT *, n_bytes IS NOT NULL AND NOT EXISTS (
    FROM named o
    WHERE o.shard = n.shard AND o.file_name = n.file_name AND o.row_no > n.row_no AND o.n_bytes IS NOT NULL
) AS written
FROM named n
"""

VOCALS_AND_OTHERS = """
WITH stems AS (
    SELECT * FROM (SELECT DISTINCT * FROM stem_tracks) QUALIFY count(*) OVER (PARTITION BY clip_id) = 8
), mixed AS (
    SELECT clip_id, i, sum(v) FILTER (stem = 3) / 2 AS voice, sum(v) FILTER (stem < 3) / 2 AS rest
    FROM (SELECT *, generate_subscripts(samples, 1) AS i, unnest(samples)::DOUBLE AS v FROM stems)
    WHERE i <= n_samples GROUP BY clip_id, i
)
SELECT clip_id, sample_rate, n_samples, coalesce(list(voice ORDER BY i) FILTER (i > 0), []) AS vocals,
       coalesce(list(rest ORDER BY i) FILTER (i > 0), []) AS others
FROM (SELECT DISTINCT clip_id, sample_rate, n_samples FROM stems) LEFT JOIN mixed USING (clip_id)
GROUP BY ALL
"""
