"""DuckDB reference SQL for `queries.annotation`."""

from vocalog.queries import sql_parts as parts
from vocalog.queries.recordings_sql import MANIFEST_RECORDS

_DURATIONS = parts.readable_wavs(parts.PAYLOADS, "clip_id", "payload")

PITCH_CONTOURS = """
WITH frames AS (
    SELECT clip_id, generate_subscripts(pitch, 1) - 1 AS i, unnest(pitch)::DOUBLE AS hz,
           unnest(periodicity)::DOUBLE AS strength
    FROM (SELECT DISTINCT * FROM clip_tracks) WHERE pitch IS NOT NULL
), marked AS (
    SELECT *, IF(strength >= 0.065, {'i': i, 'hz': hz}, NULL) AS anchor FROM frames
), bridged AS (
    SELECT *, last_value(anchor IGNORE NULLS) OVER (PARTITION BY clip_id ORDER BY i) AS a,
           last_value(anchor IGNORE NULLS) OVER (PARTITION BY clip_id ORDER BY i DESC) AS b
    FROM marked
)
SELECT clip_id, i::INT AS frame_no, (i + 0.5::DOUBLE) * 0.01 AS time_s, anchor IS NOT NULL AS voiced,
       CASE WHEN a.i < b.i THEN a.hz + (b.hz - a.hz) * (i - a.i) / (b.i - a.i)
            ELSE coalesce(a.hz, b.hz, hz) END AS pitch
FROM bridged
"""

ANNOTATED_CLIPS = f"""
WITH tracks AS (SELECT DISTINCT * FROM clip_tracks), segments AS (SELECT DISTINCT * FROM voice_segments),
pitch AS (
    SELECT clip_id, avg(pitch) AS utterance_pitch_mean, stddev_samp(pitch) AS utterance_pitch_std
    FROM ({PITCH_CONTOURS}) GROUP BY clip_id
), noise AS (
    SELECT clip_id, avg(s) AS snr, avg(c) AS c50
    FROM (SELECT clip_id, generate_subscripts(coalesce(snr, c50), 1) - 1 AS i,
                 unnest(snr)::DOUBLE AS s, unnest(c50)::DOUBLE AS c FROM tracks) f
    WHERE NOT coalesce(s = 0 AND c = 0, false) AND EXISTS (
        FROM segments g WHERE g.clip_id = f.clip_id
         AND floor(seg_start * (16000 / 270)) <= i AND i < floor(seg_end * (16000 / 270)))
    GROUP BY clip_id
), speech AS (SELECT clip_id, sum(seg_end - seg_start) AS seconds FROM segments GROUP BY clip_id)
SELECT clip_id, c.shard, transcription AS text, utterance_pitch_mean, utterance_pitch_std, noise.snr, noise.c50,
       coalesce(seconds, 0) AS speech_duration, phonemes,
       length(phonemes) / coalesce(nullif(seconds, 0), 0.01) AS speaking_rate, stoi, sdr AS si_sdr, pesq
FROM clips c JOIN ({parts.spelled("clips", "clip_id", "transcription")}) USING (clip_id)
LEFT JOIN tracks USING (clip_id) LEFT JOIN pitch USING (clip_id)
LEFT JOIN noise USING (clip_id) LEFT JOIN speech USING (clip_id)
"""

SPEECH_COVERAGE = f"""
WITH fresh AS (
    SELECT *, greatest(seg_start, max(seg_end) OVER (
        PARTITION BY clip_id ORDER BY seg_start, seg_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS new_from
    FROM (SELECT DISTINCT * FROM voice_segments)
)
SELECT clip_id, count(seg_no) AS n_segments, coalesce(sum(seg_end - seg_start), 0) AS speech_duration,
       sum(greatest(seg_end - new_from, 0)) AS covered_duration, duration AS audio_duration,
       duration - sum(greatest(least(seg_end, duration) - new_from, 0)) AS silence_duration
FROM clips LEFT JOIN fresh USING (clip_id) LEFT JOIN ({_DURATIONS}) USING (clip_id)
GROUP BY clip_id, duration
"""

PHONEMIZED_TRANSCRIPTS = f"""
SELECT utt_id, phonemes, n_words, n_unknown,
       length(phonemes) / IF(speech_duration = 0, 0.01, {parts.present("speech_duration")}) AS phoneme_rate
FROM utterances JOIN ({parts.spelled("utterances", "utt_id", "text")}) USING (utt_id)
"""

RATES_OVER_AUDIO = f"""
SELECT clip_id, length(phonemes)::INT AS n_units, duration, n_units / nullif(duration, 0) AS speaking_rate
FROM ({parts.spelled("clips", "clip_id", "transcription")}) LEFT JOIN ({_DURATIONS}) USING (clip_id)
"""

WORD_RATE_CLASSES = f"""
WITH files AS (
    SELECT DISTINCT path,
           {parts.little_endian("h", "40", 4)} / nullif({parts.little_endian("h", "28", 4)}, 0) AS seconds
    FROM (SELECT path, hex(header) AS h FROM wav_listing)
    WHERE length(h) = 88 AND {parts.has_tag("h", "0", "RIFF")}
      AND {parts.has_tag("h", "8", "WAVE")} AND {parts.has_tag("h", "36", "data")}
), rated AS (
    SELECT utt_id, shard,
           coalesce(len(regexp_extract_all(text, '[^{parts.WHITESPACE_CHARS}]+')) / nullif(seconds, 0), 0) AS computed_rate
    FROM utterances LEFT JOIN files
      ON path = replace('audio_outputs/' || file_name, 'audio_outputs/audio_outputs/', 'audio_outputs/')
    QUALIFY count(text) OVER (PARTITION BY shard) > 0 AND count(file_name) OVER (PARTITION BY shard) > 0
), quantiles AS (
    SELECT shard, v[1] AS lo, v[-1] AS hi,
           list_transform(list_transform(range(8), lambda k: (len(v) - 1) * k), lambda p:
               v[p // 7 + 1] + coalesce(v[p // 7 + 2] - v[p // 7 + 1], 0) * (p % 7 / 7)) AS cuts
    FROM (SELECT shard, list(computed_rate ORDER BY computed_rate) AS v FROM rated GROUP BY shard)
), edges AS (
    SELECT shard, CASE WHEN list_unique(cuts) = 8 THEN cuts ELSE {parts.equal_width_edges("7")} END AS edges FROM quantiles
)
SELECT utt_id, shard, computed_rate, {parts.label("computed_rate", "edges", parts.RATE_CLASSES)} AS speaking_rate
FROM rated JOIN edges USING (shard)
"""

UNKNOWN_WORDS = r"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT utt_id) AS n_utterances,
       count(DISTINCT speaker_id) AS n_speakers
FROM (SELECT utt_id, speaker_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM utterances)
ANTI JOIN lexicon USING (word)
GROUP BY word
"""

_KEYED_MANIFEST_RECORDS = (
    f"(SELECT *, manifest || ':' || line_no AS record FROM ({MANIFEST_RECORDS}))"
)
_RATE_KEYWORD = parts.label(
    "phoneme_rate",
    parts.saved_edges("v2", "speaking_rate"),
    parts.saved_labels("v2", "speaker_rate_bins"),
)

TAGGED_MANIFEST_RECORDS = f"""
SELECT *, {_RATE_KEYWORD} AS speaking_rate
FROM (
    SELECT manifest, line_no, audio_path, transcript AS text,
           CASE WHEN audio_path IS NULL THEN 'no_audio' WHEN f.path IS NULL THEN 'file_absent'
                WHEN duration IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
           duration, phonemes, length(phonemes) / nullif(duration, 0) AS phoneme_rate
    FROM {_KEYED_MANIFEST_RECORDS} JOIN ({parts.spelled(_KEYED_MANIFEST_RECORDS, "record", "transcript")}) USING (record)
    LEFT JOIN audio_files f ON f.path = audio_path
    LEFT JOIN ({parts.readable_wavs("FROM audio_files", "path", "content")}) w ON w.path = audio_path
)
"""
