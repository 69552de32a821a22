-- Shared prefix: every log row judged, and the valid answers (DuckDB).
-- DuckDB names a non-negative JSON integer UBIGINT and a negative one BIGINT.
WITH judged AS (
    SELECT id AS seq, guid AS event_id, actorguid AS actor_id, levelguid AS level_id,
           interaction AS raw,
           CASE WHEN json_valid(interaction) AND json_type(interaction) = 'OBJECT'
                THEN interaction::JSON END AS doc
    FROM answer_log
), typed AS (
    SELECT *,
           json_type(doc, '$.ruleId') AS t_rule,
           json_type(doc, '$.correct') AS t_correct,
           json_type(doc, '$.timestamp') AS t_ts,
           json_type(doc, '$.exerciseId') AS t_ex,
           json_type(doc, '$.progress') AS t_progress
    FROM judged
), reasons AS (
    SELECT *,
           CASE
               WHEN raw IS NULL THEN 'null_payload'
               WHEN doc IS NULL THEN 'malformed_json'
               WHEN coalesce(t_rule, 'NULL') = 'NULL' OR coalesce(t_correct, 'NULL') = 'NULL'
                    OR coalesce(t_ts, 'NULL') = 'NULL' OR coalesce(t_ex, 'NULL') = 'NULL'
                   THEN 'missing_field'
               WHEN t_rule <> 'VARCHAR' OR t_correct <> 'BOOLEAN' OR t_ex <> 'VARCHAR'
                    OR t_ts NOT IN ('BIGINT', 'UBIGINT')
                    OR try_cast(json_extract_string(doc, '$.timestamp') AS BIGINT) IS NULL
                    OR (t_progress IS NOT NULL AND t_progress NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
                   THEN 'wrong_type'
               WHEN level_id IS NULL THEN 'missing_level'
           END AS reason
    FROM typed
), parsed AS (
    SELECT seq, event_id, actor_id, level_id,
           CASE WHEN t_rule = 'VARCHAR' THEN json_extract_string(doc, '$.ruleId') END AS rule_id,
           CASE WHEN t_ex = 'VARCHAR' THEN json_extract_string(doc, '$.exerciseId') END AS exercise_id,
           CASE WHEN t_correct = 'BOOLEAN' THEN json_extract_string(doc, '$.correct')::BOOLEAN END AS correct,
           CASE WHEN t_progress IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(doc, '$.progress')::DOUBLE END AS progress,
           CASE WHEN t_ts IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, '$.timestamp') AS BIGINT) END AS ts_ms,
           raw, reason
    FROM reasons
), answers AS (
    SELECT seq, event_id, actor_id, level_id, rule_id, exercise_id, correct, progress, ts_ms
    FROM parsed WHERE reason IS NULL
)
