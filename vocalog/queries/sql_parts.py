"""DuckDB SQL fragments shared by the `*_sql` modules.

They are written independently of the Spark code and share no constants with it.
"""

WHITESPACE_CHARS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
RATE_CLASSES = "['very slowly', 'slowly', 'slightly slowly', 'moderate speed', 'slightly fast', 'fast', 'very fast']"

# One entry per row-level measure: (column, label column, labels file key, edges file key, default tolerance).
MEASURES = (
    ("speaking_rate", "speaking_rate", "speaker_rate_bins", "speaking_rate", "4.0"),
    ("snr", "noise", "snr_bins", "noise", "3.5"),
    ("c50", "reverberation", "reverberation_bins", "reverberation", "4.0"),
    (
        "utterance_pitch_std",
        "speech_monotony",
        "utterance_level_std",
        "speech_monotony",
        "4.0",
    ),
    ("si_sdr", "sdr_noise", "sdr_bins", "si-sdr", "NULL"),
    ("pesq", "pesq_speech_quality", "pesq_bins", "pesq", "NULL"),
)


def present(value: str) -> str:
    return f"(CASE WHEN NOT isnan({value}) THEN {value} END)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def base_name(path: str) -> str:
    return f"string_split({path}, '/')[-1]"


def settings_file(file_name: str) -> str:
    return f"(SELECT content FROM config_files WHERE file_name = '{file_name}')"


def saved_labels(version: str, key: str) -> str:
    return f"""({settings_file(f"labels_{version}.json")}::JSON -> '$."{key}"')::VARCHAR[]"""


def saved_edges(version: str, key: str) -> str:
    return (
        f"""({settings_file(f"edges_{version}.json")}::JSON -> '$."{key}"')::DOUBLE[]"""
    )


def bin_no(value: str, edges: str) -> str:
    """Build SQL for a value's bin index: the number of inner edges below it. DuckDB sorts NaN above every number."""
    return f"(CASE WHEN {value} IS NOT NULL THEN len(list_filter({edges}[2:-2], lambda e: e < {value})) END)"


def label(value: str, edges: str, labels: str) -> str:
    return f"({labels})[{bin_no(value, f'({edges})')} + 1]"


def unpivot_measures(version: str = "v2", n_measures: int = 6) -> str:
    """Build SQL that unpivots utterances to one row per measure: `raw`, `value` (null if missing) and its settings."""
    return " UNION ALL ".join(
        f"""
        SELECT utt_id, corpus, split, shard, speaker_id, received_at,
               '{column}' AS measure, '{label_column}' AS label_column, '{edges_key}' AS feature,
               {column} AS raw, {present(column)} AS value, {tolerance}::DOUBLE AS t,
               {saved_labels(version, labels_key)} AS labels, {saved_edges(version, edges_key)} AS saved
        FROM utterances"""
        for column, label_column, labels_key, edges_key, tolerance in MEASURES[
            :n_measures
        ]
    )


def with_outliers_nulled(values_sql: str, group_by: str) -> str:
    """Build SQL that adds `kept`: `value`, or null if it is an outlier in its group at tolerance `t`."""
    return f"""
    SELECT *, CASE WHEN t IS NULL OR abs(value - mean) < t * std THEN value END AS kept
    FROM (SELECT *, avg(value) OVER g AS mean,
                 IF(min(value) OVER g = max(value) OVER g, 0, stddev_pop(value) OVER g) AS std
          FROM ({values_sql}) WINDOW g AS (PARTITION BY {group_by}))"""


def span(value: str) -> str:
    margin = f"IF(min({value}) = max({value}), 0.5, 0)"
    return f"coalesce(min({value}) - {margin}, 0) AS lo, coalesce(max({value}) + {margin}, 1) AS hi"


def equal_width_edges(n_bins: str) -> str:
    return f"list_transform(range({n_bins} + 1), lambda k: IF(k = {n_bins}, hi, lo + k * ((hi - lo) / {n_bins})))"


def fitted(values_sql: str, group_by: str) -> str:
    """Build SQL that computes each group's bin `edges` and `n_kept` from the `value`, `t` and `labels` columns."""
    return f"""
    SELECT {group_by}, n_kept, {equal_width_edges("n")} AS edges
    FROM (SELECT {group_by}, any_value(len(labels)) AS n, count(kept) AS n_kept, {span("kept")}
          FROM ({with_outliers_nulled(values_sql, group_by)}) GROUP BY {group_by})"""


def speakers(group_by: str = "speaker_id", order_by: str = "utt_id") -> str:
    pitch = present("utterance_pitch_mean")
    return f"""
    SELECT {group_by}, arg_min(gender, {order_by}) AS gender, count(*) AS n_rows,
           count({pitch}) AS n_values, avg({pitch}) AS mean_pitch
    FROM utterances WHERE speaker_id IS NOT NULL GROUP BY {group_by}"""


def saved_pitch_edges(version: str) -> str:
    male_edges = saved_edges(version, "pitch_bins_male")
    female_edges = saved_edges(version, "pitch_bins_female")
    return f"(CASE gender WHEN 'male' THEN {male_edges} WHEN 'female' THEN {female_edges} END)"


def saved_pitch(version: str) -> str:
    """Build SQL that assigns each speaker a `pitch` label using the saved bin edges."""
    pitch_label = label(
        "mean_pitch",
        saved_pitch_edges(version),
        saved_labels(version, "speaker_level_pitch_bins"),
    )
    return f"SELECT *, {pitch_label} AS pitch FROM ({speakers()})"


def saved_keywords(version: str, n_measures: int = 6) -> str:
    """Build a select list that labels the row-level measures of a table aliased as `u`."""
    return ", ".join(
        f"{label(f'u.{column}', saved_edges(version, edges_key), saved_labels(version, labels_key))} AS {label_column}"
        for column, label_column, labels_key, edges_key, _ in MEASURES[:n_measures]
    )


IS_COMPLETE = f"({present('snr')} IS NOT NULL AND {present('c50')} IS NOT NULL)"

SPEAKER_NAMES = f"""
SELECT key AS speaker_id, nullif(value ->> '$', '') AS name
FROM (SELECT {settings_file("speaker_names.json")} AS content), json_each(content)
"""

PAYLOADS = """
SELECT c.*, coalesce(c.audio.bytes, f.content) AS payload,
       CASE WHEN c.audio.bytes IS NOT NULL THEN 'bytes' WHEN f.content IS NOT NULL THEN 'path'
            ELSE 'none' END AS source,
       IF(payload IS NULL, '', 'audio_outputs/' || shard[:-9] || '_row' || row_no || '.wav') AS file_name
FROM clips c LEFT JOIN audio_files f ON f.path = c.audio.path
"""


def little_endian(hex_expr: str, offset: str, n_bytes: int) -> str:
    hex_digits = " || ".join(
        f"substr({hex_expr}, 2 * ({offset} + {i}) + 1, 2)"
        for i in reversed(range(n_bytes))
    )
    return f"try_cast('0x' || {hex_digits} AS BIGINT)"


def has_tag(hex_expr: str, offset: str, tag: str) -> str:
    return f"(substr({hex_expr}, 2 * {offset} + 1, 8) = '{tag.encode().hex().upper()}')"


def readable_wavs(files_sql: str, key_column: str, content_column: str) -> str:
    """Build SQL that returns the key, `sample_rate`, `channels`, `n_frames` and `duration` of each readable WAV."""
    chunk_size = little_endian("h", "pos + 4", 4)
    return f"""
    WITH RECURSIVE chunks AS (
        SELECT id, h, 12::BIGINT AS pos FROM (SELECT {key_column} AS id, hex({content_column}) AS h FROM ({files_sql}))
        WHERE {has_tag("h", "0", "RIFF")} AND {has_tag("h", "8", "WAVE")}
        UNION ALL
        SELECT id, h, pos + 8 + {chunk_size} + {chunk_size} % 2 FROM chunks
        WHERE 2 * (pos + 16 + {chunk_size}) <= length(h) AND NOT {has_tag("h", "pos", "data")}
    ), formats AS (
        SELECT id, {little_endian("h", "pos + 10", 2)} AS channels, {little_endian("h", "pos + 12", 4)} AS rate
        FROM chunks
        WHERE {has_tag("h", "pos", "fmt ")}
          AND {little_endian("h", "pos + 8", 2)} = 1 AND {little_endian("h", "pos + 22", 2)} = 16
    ), samples AS (
        SELECT id, {chunk_size} AS n_bytes FROM chunks
        WHERE {has_tag("h", "pos", "data")} AND 2 * (pos + 8 + {chunk_size}) <= length(h)
    )
    SELECT id AS {key_column}, rate::INT AS sample_rate, channels::INT AS channels,
           n_bytes // (2 * channels) AS n_frames, n_frames / rate AS duration
    FROM formats JOIN samples USING (id) WHERE rate > 0 AND channels > 0"""


def spelled(table: str, key_column: str, text: str) -> str:
    """Build SQL that phonemizes text, returning the key, `phonemes`, `n_words` and `n_unknown` for each row."""
    return rf"""
    WITH pieces AS (
        SELECT {key_column}, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
        FROM (SELECT {key_column}, [''] || regexp_extract_all(lower(coalesce({text}, '')), '\p{{L}}+|\P{{L}}+') AS runs
              FROM {table})
    )
    SELECT {key_column}, string_agg(coalesce(sound, word), '' ORDER BY place) AS phonemes,
           count_if(regexp_matches(word, '\p{{L}}'))::INT AS n_words,
           (n_words - count(sound))::INT AS n_unknown
    FROM pieces
    LEFT JOIN (SELECT word, arg_min(phonemes, variant_no) AS sound FROM lexicon
               WHERE regexp_matches(word, '\p{{L}}') GROUP BY word) USING (word)
    GROUP BY {key_column}"""
