"""DuckDB SQL equivalents of the queries in `queries.statistics`."""

from vocalog.queries import sql_parts as parts

_SPEECH_SECONDS = parts.present("speech_duration")


def _keywords_sql(version: str, n_measures: int = 6, of: str = "raw") -> str:
    return f"""
    SELECT *, {parts.bin_no(of, "saved")} AS k, labels[k + 1] AS label FROM ({parts.unpivot_measures(version, n_measures)})"""


CORPUS_SUMMARY = f"""
SELECT corpus, split, count(*) AS n_rows, count(DISTINCT shard) AS n_shards,
       count(DISTINCT sample_id) AS n_samples, count(DISTINCT speaker_id) AS n_speakers,
       coalesce(sum(len(regexp_extract_all(text, '[^{parts.WHITESPACE_CHARS}]+'))), 0)::BIGINT AS n_words,
       coalesce(sum({_SPEECH_SECONDS}), 0) / 3600 AS hours,
       coalesce(sum({_SPEECH_SECONDS}) FILTER (gender = 'male'), 0) / 3600 AS male_hours,
       coalesce(sum({_SPEECH_SECONDS}) FILTER (gender = 'female'), 0) / 3600 AS female_hours
FROM utterances GROUP BY corpus, split
"""

CATEGORY_COUNTS = """
SELECT column_name, value, count(*) AS n_rows
FROM (SELECT unnest(['split', 'gender', 'accent']) AS column_name, unnest([split, gender, accent]) AS value
      FROM utterances)
GROUP BY ALL
"""

LABEL_COUNTS = f"""
WITH counts AS (
    SELECT label_column AS column_name, label, count(*) AS n_rows,
           count(*) OVER (PARTITION BY label_column)::INT AS n_distinct
    FROM ({_keywords_sql("v2")}) GROUP BY label_column, label
)
SELECT column_name, label, n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, label)::INT AS place, n_distinct
FROM counts WHERE label IS NOT NULL
"""

LABEL_MIGRATION = f"""
SELECT measure, o.label AS old_label, n.label AS new_label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY measure, o.label) AS share
FROM ({_keywords_sql("v1", 4)}) o JOIN ({_keywords_sql("v2", 4)}) n USING (utt_id, measure)
WHERE o.raw IS NOT NULL GROUP BY measure, o.label, n.label
"""

EDGE_COVERAGE = f"""
SELECT corpus, measure, count(value) AS n_values, count(*) FILTER (value < saved[1]) AS n_below,
       count(*) FILTER (value > saved[-1]) AS n_above, count(DISTINCT k)::INT AS bins_used,
       list_max(map_values(histogram(k))) / nullif(n_values, 0) AS top_share
FROM ({_keywords_sql("v2", of="value")}) GROUP BY corpus, measure
"""

_MODAL_LABEL_COLUMNS = ", ".join(
    f"max(label) FILTER (label_column = '{label_column}') AS {label_column}"
    for label_column in (
        "speaking_rate",
        "reverberation",
        "speech_monotony",
        "sdr_noise",
    )
)
SPEAKER_PROFILES = f"""
WITH usual AS (
    SELECT speaker_id, {_MODAL_LABEL_COLUMNS}
    FROM (SELECT speaker_id, label_column, label FROM ({_keywords_sql("v2", of="value")}) WHERE k IS NOT NULL
          GROUP BY speaker_id, label_column, k, label
          QUALIFY row_number() OVER (PARTITION BY speaker_id, label_column ORDER BY count(*) DESC, k) = 1)
    GROUP BY speaker_id
), sizes AS (
    SELECT speaker_id, count(*) AS n_rows, coalesce(sum({_SPEECH_SECONDS}), 0) / 3600 AS hours,
           count(DISTINCT gender)::INT AS n_genders
    FROM utterances WHERE speaker_id IS NOT NULL GROUP BY speaker_id
)
SELECT speaker_id, name, n_rows, hours, n_genders, usual.* EXCLUDE (speaker_id)
FROM sizes LEFT JOIN usual USING (speaker_id) LEFT JOIN ({parts.SPEAKER_NAMES}) USING (speaker_id)
"""
