"""DuckDB SQL equivalents of the queries in `queries.describing`.

Generated text has no fixed wording, so the statements for generation jobs omit that column.
"""

from vocalog.queries import sql_parts as parts
from vocalog.queries.annotation_sql import ANNOTATED_CLIPS, WORD_RATE_CLASSES
from vocalog.queries.combining_sql import PIPED_ROSTER_GENDERS, SPEAKER_SHARD_NAMES
from vocalog.queries.tagging_sql import TAGGED_CORPORA

_NAMED_PROMPT_FIELDS = (
    "speaker_name",
    "speaking_rate",
    "noise",
    "reverberation",
    "speech_monotony",
)
_QUALITY_FIELDS = ("sdr_noise", "pesq_speech_quality")
_LLM_RESPONSES = """
SELECT DISTINCT *, IF(backend = 'local', substr(reply, length(prompt) + 1), reply) AS description
FROM llm_replies WHERE status = 'ok' AND reply IS NOT NULL
"""
_CHECKPOINTS = r"""
SELECT *, try_cast(regexp_extract(file_name, '[0-9]+') AS BIGINT) AS step FROM checkpoint_files
WHERE regexp_full_match(file_name, 'checkpoint-[0-9]+\.json')
"""


def _fill_template_sql(fields: tuple[str, ...]) -> str:
    """Build SQL that fills the given placeholders in `content`, yielding null if a required value is null."""
    cases = " ".join(f"WHEN '[{field}]' THEN {field}" for field in fields)
    tokens = r"regexp_extract_all(content, '\[\w+\]|[^\[]+|\[')"
    return f"list_reduce(list_transform({tokens}, lambda p: CASE p {cases} ELSE p END), lambda a, b: a || b)"


def _prompts_sql(version: str, fields: tuple[str, ...], template_expr: str) -> str:
    return f"""
    SELECT *, {_fill_template_sql((*fields, "gender", "accent", "pitch"))} AS prompt
    FROM (
        SELECT utt_id, split, speaker_id, u.gender, accent, pitch, name AS speaker_name, {template_expr} AS template,
               {parts.saved_keywords(version, len(fields) - 1)}
        FROM utterances u
        LEFT JOIN ({parts.saved_pitch(version)}) USING (speaker_id)
        LEFT JOIN ({parts.SPEAKER_NAMES}) USING (speaker_id)
    ) JOIN config_files ON file_name = template"""


def _with_named_prompt(source_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (content), {_fill_template_sql(_NAMED_PROMPT_FIELDS + _QUALITY_FIELDS)} AS prompt
    FROM (SELECT *, {parts.settings_file("prompt_new_named.txt")} AS content FROM ({source_sql}))"""


def _with_quality_verdict(source_sql: str) -> str:
    return f"""
    SELECT *, CASE WHEN sdr_noise = noises[2] AND reverberation = rooms[1] THEN 'very poor recording'
                   WHEN sdr_noise = noises[-1] AND reverberation = rooms[-1] THEN 'very good recording' END AS verdict
    FROM (SELECT *, {parts.saved_labels("v2", "sdr_bins")} AS noises,
                 {parts.saved_labels("v2", "reverberation_bins")} AS rooms FROM ({source_sql}))"""


_NEW_PROMPTS = _prompts_sql(
    "v2",
    _NAMED_PROMPT_FIELDS + _QUALITY_FIELDS,
    """CASE WHEN name IS NOT NULL THEN 'prompt_new_named.txt'
            WHEN accent <> 'Unindentified' THEN 'prompt_new_accent.txt' ELSE 'prompt_new.txt' END""",
)
_LEGACY_PROMPTS = _prompts_sql(
    "v1",
    _NAMED_PROMPT_FIELDS,
    "IF(name IS NULL, 'prompt_legacy.txt', 'prompt_legacy_named.txt')",
)

PROMPTS = f"SELECT utt_id, template, prompt FROM ({_NEW_PROMPTS})"

LEGACY_PROMPTS = f"SELECT utt_id, template, prompt FROM ({_LEGACY_PROMPTS})"

PROMPT_COUNTS = f"""
SELECT template, prompt, count(*) AS n_rows, count(DISTINCT speaker_id) AS n_speakers, min(utt_id) AS first_utt_id
FROM ({_NEW_PROMPTS}) WHERE prompt IS NOT NULL GROUP BY template, prompt
"""

PROMPTS_WITH_VERDICTS = _with_quality_verdict(_NEW_PROMPTS)

# The next two statements shadow `utterances` with a CTE so they can reuse queries written against that table.
DESCRIBED_CORPORA = _with_quality_verdict(f"""
WITH utterances AS MATERIALIZED (
    SELECT *, clip_id AS utt_id FROM ({ANNOTATED_CLIPS}) JOIN ({PIPED_ROSTER_GENDERS}) USING (clip_id)
    JOIN (SELECT clip_id, corpus, received_at, sha256(audio.bytes) AS sha256 FROM clips) USING (clip_id)
    WHERE {parts.IS_COMPLETE}
)
SELECT *, {_fill_template_sql((*_NAMED_PROMPT_FIELDS, *_QUALITY_FIELDS, "gender", "pitch"))} AS prompt
FROM (
    SELECT *, name AS speaker_name, IF(name IS NULL, 'prompt_new.txt', 'prompt_new_named.txt') AS template
    FROM ({TAGGED_CORPORA}) JOIN (SELECT utt_id, clip_id, speaker_id, gender, sha256 FROM utterances) USING (utt_id)
    LEFT JOIN ({parts.SPEAKER_NAMES}) USING (speaker_id)
) JOIN config_files ON file_name = template
""")

RELABELLED_SPEAKER_PROMPTS = _with_named_prompt(f"""
WITH utterances AS MATERIALIZED (FROM main.utterances WHERE corpus = 'studiovoices' AND {parts.IS_COMPLETE})
SELECT * REPLACE (coalesce(word_rate, speaking_rate) AS speaking_rate),
       new_name[:-9] AS folder, split_part(folder, '_', 2) AS speaker_name
FROM (SELECT utt_id, shard, {parts.saved_keywords("v2")} FROM utterances u) JOIN ({SPEAKER_SHARD_NAMES}) USING (shard)
LEFT JOIN (SELECT utt_id, speaking_rate AS word_rate FROM ({WORD_RATE_CLASSES})) USING (utt_id)
WHERE len(string_split(new_name, '_')) = 2
""")

SPEAKER_FILE_PROMPTS = _with_named_prompt(f"""
SELECT utt_id, shard[:-9] AS folder, split_part(folder, '_', 1) AS file_speaker_id,
       split_part(folder, '_', 2) AS speaker_name, {parts.saved_keywords("v2")}
FROM utterances u WHERE corpus = 'studiovoices' AND len(string_split(shard, '_')) = 2
""")

RAW_CLIP_PROMPTS = _with_named_prompt(f"""
SELECT file_name, clip_id, 'Velmira' AS speaker_name, {parts.saved_keywords("v2")}
FROM ({ANNOTATED_CLIPS}) u JOIN ({parts.PAYLOADS}) USING (clip_id) WHERE {parts.IS_COMPLETE}
""")

RESTORED_TEXTS = f"""
WITH usable AS (
    SELECT shard, step, try_cast(parsed AS VARCHAR[]) AS texts
    FROM (SELECT *, try_cast(content AS JSON) AS parsed FROM ({_CHECKPOINTS}))
    WHERE json_type(parsed) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(parsed, '$[*]'))
    QUALIFY row_number() OVER (PARTITION BY shard ORDER BY step DESC, file_name DESC) = 1
)
SELECT utt_id, shard, coalesce(step, 0) AS resumed_step, texts[row_no + 1] IS NOT NULL AS restored,
       texts[row_no + 1] AS restored_text
FROM utterances LEFT JOIN usable USING (shard)
"""

CHECKPOINTS_TO_KEEP = f"""
SELECT shard, file_name, step,
       row_number() OVER (PARTITION BY shard ORDER BY step DESC, file_name DESC) = 1 AS keep,
       coalesce(strlen(content), 0) AS n_bytes
FROM ({_CHECKPOINTS})
"""

LOGGED_RESPONSES = f"""
WITH asked AS (
    SELECT utt_id, count(DISTINCT request_id) AS n, max(attempt) AS attempts FROM llm_replies GROUP BY utt_id
), earliest AS (SELECT DISTINCT ON (utt_id) utt_id, description FROM ({_LLM_RESPONSES}) ORDER BY sent_at, request_id)
SELECT utt_id, split,
       CASE WHEN description IS NOT NULL THEN 'done' WHEN attempts >= 5 THEN 'failed' ELSE 'pending' END AS state,
       coalesce(n, 0) AS n_requests, description AS text_description
FROM utterances LEFT JOIN asked USING (utt_id) LEFT JOIN earliest USING (utt_id)
"""

CHUNK_PROGRESS = f"""
SELECT corpus, split, chunk_no, min(utt_id) AS first_utt_id, max(utt_id) AS last_utt_id, count(*) AS n_rows,
       count(*) FILTER (done) AS n_done, bool_and(done) AS finished
FROM (SELECT *, (row_number() OVER (PARTITION BY corpus, split ORDER BY utt_id) - 1) // 1000 AS chunk_no,
             utt_id IN (SELECT utt_id FROM ({_LLM_RESPONSES})) AS done FROM utterances)
GROUP BY corpus, split, chunk_no
"""

KEYWORD_MENTIONS = rf"""
SELECT keyword, count(*) AS n_requests,
       count(*) FILTER (
           regexp_matches(lower(description), '(^|\PL)' || regexp_escape(lower(keyword)) || '(\PL|$)')
       ) AS n_mentioned,
       n_mentioned / n_requests AS share
FROM (SELECT description, unnest(list_distinct(string_split(prompt, '''')[2:-2:2])) AS keyword FROM ({_LLM_RESPONSES}))
WHERE keyword <> '' GROUP BY keyword
"""

SPLIT_HEADS = """
SELECT utt_id, corpus, split, (row_number() OVER (PARTITION BY corpus, split ORDER BY utt_id) - 1)::INT AS position,
       sample_id
FROM utterances WHERE split IN ('train', 'dev') QUALIFY position < 128
"""
