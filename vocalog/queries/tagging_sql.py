"""DuckDB SQL equivalents of the queries in `queries.tagging`."""

from vocalog.queries import sql_parts as parts

_PITCH_LABELS = """['very low pitch', 'quite low pitch', 'slightly low pitch', 'moderate pitch',
                    'slightly high pitch', 'quite high pitch', 'very high pitch']"""
_NOISE_LABELS = """['very noisy', 'quite noisy', 'slightly noisy', 'moderate ambient sound',
                    'slightly clear', 'quite clear', 'very clear']"""
_TRAINING_VALUES = f"""
SELECT * REPLACE (IF(contains(split, 'train'), value, NULL) AS value) FROM ({parts.unpivot_measures()})
"""


def _speaker_pitch_values_sql(
    speakers_sql: str, labels_sql: str, tolerance: float
) -> str:
    """Build SQL selecting each speaker's mean pitch for bin fitting. The result always includes both genders."""
    return f"""
    SELECT *, mean_pitch AS value, {tolerance}::DOUBLE AS t, {labels_sql} AS labels
    FROM (VALUES ('male'), ('female')) genders(gender) LEFT JOIN ({speakers_sql}) USING (gender)"""


def _fitted_pitch_sql(pitch_values_sql: str, group_by: str) -> str:
    return f"""
    SELECT *, {parts.label("mean_pitch", "edges", "labels")} AS pitch
    FROM ({pitch_values_sql}) JOIN ({parts.fitted(pitch_values_sql, group_by)}) USING ({group_by})"""


def _fitted_keywords_sql(
    values_sql: str, fit_values_sql: str, group_by: str, n_measures: int
) -> str:
    columns = ", ".join(
        f"max(keyword) FILTER (label_column = '{m[1]}') AS {m[1]}"
        for m in parts.MEASURES[:n_measures]
    )
    return f"""
    SELECT utt_id, {columns}
    FROM (SELECT *, {parts.label("raw", "edges", "labels")} AS keyword
          FROM ({values_sql}) JOIN ({parts.fitted(fit_values_sql, group_by)}) USING ({group_by}))
    GROUP BY utt_id"""


def _histograms_sql(values_sql: str, group_by: str, count_alias: str) -> str:
    return f"""
    WITH staged AS (
        SELECT {group_by}, unnest(['before', 'after']) AS stage, unnest([value, kept]) AS v
        FROM ({parts.with_outliers_nulled(values_sql, group_by)})
    ), bins AS (
        SELECT {group_by}, stage, bin_no::INT AS bin_no, edges[bin_no + 1] AS low, edges[bin_no + 2] AS high
        FROM (SELECT *, {parts.equal_width_edges("100")} AS edges, unnest(range(100)) AS bin_no
              FROM (SELECT {group_by}, stage, {parts.span("v")} FROM staged GROUP BY ALL))
    )
    SELECT b.*, count(v) AS {count_alias}
    FROM bins b LEFT JOIN staged s
      ON s.{group_by} = b.{group_by} AND s.stage = b.stage AND v >= low AND v < IF(bin_no = 99, 'inf'::DOUBLE, high)
    GROUP BY ALL"""


_V2_PITCH_LABELS = parts.saved_labels("v2", "speaker_level_pitch_bins")
_V1_PITCH_LABELS = parts.saved_labels("v1", "speaker_level_pitch_bins")
_V1_VALUES = parts.unpivot_measures("v1", 4)

TAGGED_CORPORA = f"""
SELECT utt_id, corpus, split, p.pitch, k.* EXCLUDE (utt_id)
FROM utterances
JOIN ({_fitted_keywords_sql(parts.unpivot_measures(), _TRAINING_VALUES, "measure", 6)}) k USING (utt_id)
LEFT JOIN ({_fitted_pitch_sql(_speaker_pitch_values_sql(parts.speakers(), _V2_PITCH_LABELS, 2), "gender")}) p USING (speaker_id)
"""

_SHARD_SPEAKER_PITCH_VALUES = _speaker_pitch_values_sql(
    parts.speakers("shard, speaker_id", "row_no"), _V1_PITCH_LABELS, 2
)
TAGGED_PER_SHARD = f"""
SELECT utt_id, shard, p.pitch, k.* EXCLUDE (utt_id)
FROM utterances
JOIN ({_fitted_keywords_sql(_V1_VALUES, _V1_VALUES, "shard, measure", 4)}) k USING (utt_id)
LEFT JOIN ({_fitted_pitch_sql(_SHARD_SPEAKER_PITCH_VALUES, "shard, gender")}) p USING (shard, speaker_id)
"""

TAGGED_BY_SAVED_EDGES = (
    f"SELECT utt_id, shard, {parts.saved_keywords('v2')} FROM utterances u"
)

_VALUES_FOR_SAVING = f"""
SELECT feature, value, labels,
       CASE feature WHEN 'speaking_rate' THEN 5.5 WHEN 'reverberation' THEN 8
                    WHEN 'speech_monotony' THEN 2 ELSE t END AS t
FROM ({_TRAINING_VALUES})
UNION ALL
SELECT 'pitch_bins_' || gender, value, labels, t FROM ({_speaker_pitch_values_sql(parts.speakers(), _V2_PITCH_LABELS, 1.5)})
"""
FITTED_EDGES = f"""
SELECT feature, (generate_subscripts(edges, 1) - 1)::INT AS edge_no, unnest(edges) AS edge, n_kept
FROM ({parts.fitted(_VALUES_FOR_SAVING, "feature")})
"""

NOISE_FROM_LOWER_BOUND = f"""
WITH fit AS (
    SELECT {parts.equal_width_edges("7")} AS edges
    FROM (SELECT 20::DOUBLE AS lo, max(kept) AS hi
          FROM ({parts.with_outliers_nulled(parts.unpivot_measures(), "measure")}) WHERE measure = 'snr')
)
SELECT utt_id, {parts.label("snr", "SELECT edges FROM fit", _NOISE_LABELS)} AS noise FROM utterances
"""

SPEAKER_PITCH_LABELS = f"""
SELECT speaker_id, s.gender, s.n_rows, s.mean_pitch, pitch
FROM ({parts.speakers()}) s
LEFT JOIN ({_fitted_pitch_sql(_speaker_pitch_values_sql(parts.speakers(), _PITCH_LABELS, 2), "gender")}) USING (speaker_id)
"""

PITCH_BY_SAVED_EDGES = f"""
SELECT utt_id, speaker_id, pitch FROM utterances LEFT JOIN ({parts.saved_pitch("v2")}) USING (speaker_id)
"""

LOW_PITCHED_FAST_SPEECH = f"""
SELECT utt_id, speaker_id, mean_pitch, speaking_rate
FROM utterances
JOIN (SELECT speaker_id, mean_pitch FROM ({parts.speakers()})
      WHERE {parts.bin_no("mean_pitch", parts.saved_pitch_edges("v2"))} <= 2) USING (speaker_id)
WHERE NOT isnan(speaking_rate) AND speaking_rate > ({parts.saved_edges("v2", "speaking_rate")})[5]
"""

_OLD_VALUES = f"SELECT * FROM ({_V1_VALUES}) WHERE received_at < TIMESTAMPTZ '2025-03-15 00:00:00+00'"
CHANGED_KEYWORDS = f"""
SELECT utt_id, measure, {parts.label("raw", "old_fit.edges", "labels")} AS old_label,
       {parts.label("raw", "new_fit.edges", "labels")} AS new_label
FROM ({_OLD_VALUES})
JOIN ({parts.fitted(_OLD_VALUES, "measure")}) old_fit USING (measure)
JOIN ({parts.fitted(_V1_VALUES, "measure")}) new_fit USING (measure)
WHERE old_label <> new_label
"""

OUTLIERS = f"""
SELECT utt_id, measure, value, (value - mean) / nullif(std, 0) AS z
FROM ({parts.with_outliers_nulled(_TRAINING_VALUES, "measure")}) WHERE value IS NOT NULL AND kept IS NULL
"""

MEASURE_HISTOGRAMS = _histograms_sql(_TRAINING_VALUES, "measure", "n_values")

SPEAKER_PITCH_HISTOGRAMS = _histograms_sql(
    _speaker_pitch_values_sql(parts.speakers(), _PITCH_LABELS, 2),
    "gender",
    "n_speakers",
)

QUANTILE_EDGES = f"""
SELECT measure, (generate_subscripts(edges, 1) - 1)::INT AS edge_no, unnest(edges) AS edge, n_values
FROM (SELECT measure, count(*) AS n_values, quantile_cont(value, {[k / 7 for k in range(8)]}::DOUBLE[]) AS edges
      FROM ({parts.unpivot_measures()}) WHERE value IS NOT NULL GROUP BY measure)
"""
