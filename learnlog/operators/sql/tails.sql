-- name: event_gaps
SELECT seq, actor_id, ts_ms, gap_ms, new_session::INTEGER AS new_session,
       ts_ms::VARCHAR || CASE WHEN new_session = 1 THEN ';' ELSE '' END AS marker
FROM flagged
-- name: sessionize
SELECT seq, actor_id, ts_ms, session_idx, actor_id || session_idx::VARCHAR AS session_id FROM sess
-- name: session_durations
SELECT * FROM durations
-- name: session_count
SELECT actor_id, session_count AS sessions FROM summary
-- name: average_session_time
SELECT actor_id, avg_session_ms FROM summary
-- name: session_summary
SELECT * FROM summary
-- name: training_duration
SELECT actor_id, training_ms FROM summary
-- name: first_last_activity
SELECT actor_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, make_timestamp(min(ts_ms) * 1000) AS first_at,
       floor(max(ts_ms) / 1000)::BIGINT AS last_use_s
FROM answers GROUP BY actor_id
-- name: session_summary_by_timeout
SELECT actor_id, 300000::BIGINT AS timeout_ms, session_count, total_session_ms, training_ms FROM summary
UNION ALL
SELECT actor_id, 21600000::BIGINT AS timeout_ms, session_count, total_session_ms, training_ms FROM long_summary
-- name: progress_events
SELECT DISTINCT actor_id, level_id, rule_id, exercise_id, correct, progress, ts_ms FROM answers WHERE progress > 0
-- name: best_level_progress
SELECT actor_id, level_id, max(progress) AS best_progress FROM answers WHERE progress > 0 GROUP BY actor_id, level_id
-- name: level_progress
SELECT actor_id, level_id, progress FROM lv
-- name: level_completion
SELECT actor_id, level_id, completed_ms FROM lv
-- name: catalog_progress
SELECT actor_id, level_id, best_positive AS best_progress FROM lv
WHERE best_positive IS NOT NULL AND level_id IN (SELECT level_id FROM catalog)
-- name: global_progress
SELECT actor_id, global_progress FROM gp
-- name: level_completion_funnel
SELECT coalesce(f.level_id, c.level_id) AS level_id, coalesce(f.touched, 0) AS touched,
       coalesce(f.completed, 0) AS completed, c.level_id IS NOT NULL AS in_catalog
FROM (SELECT level_id, count(*) AS touched, count(completed_ms) AS completed FROM lv GROUP BY level_id) f
FULL OUTER JOIN (SELECT DISTINCT level_id FROM catalog) c ON f.level_id = c.level_id
-- name: rule_mastery
SELECT * FROM mastery
-- name: rule_counts
SELECT actor_id, known_rules, total_rules FROM rule_totals
-- name: rule_level_conflicts
SELECT actor_id, rule_id, levels, learned_levels, counted_as FROM verdicts
WHERE levels >= 2 AND learned_levels > 0 AND learned_levels < levels
-- name: rule_mastery_rates
SELECT level_id, rule_id, count(*) AS actors, count(*) FILTER (WHERE learned) AS learned_actors,
       (count(*) FILTER (WHERE learned))::DOUBLE / count(*) AS learned_share
FROM mastery GROUP BY level_id, rule_id
-- name: daily_report_levels
SELECT m.actor_id, m.level_id, m.rule_id, l.progress, l.completed_ms, m.learned
FROM mastery m JOIN lv l ON m.actor_id = l.actor_id AND m.level_id = l.level_id
-- name: daily_report_preview
SELECT * FROM figures ORDER BY actor_id LIMIT 3
-- name: daily_report_flat
SELECT * FROM figures
-- name: daily_report_csv_export
SELECT *, DATE '2024-01-16' AS export_date FROM figures
-- name: daily_report_backfill
SELECT p.report_day, f.* FROM (
    SELECT DISTINCT DATE '1970-01-01' + (ts_ms // 86400000)::INTEGER AS report_day, actor_id
    FROM answers
    WHERE ts_ms % 86400000 <> 0 AND ends_with(actor_id, '@lsf')
      AND ts_ms > 1704067200000 AND ts_ms < 1711929600000
) p JOIN figures f ON p.actor_id = f.actor_id
-- name: level_progress_upsert
SELECT actor_id, level_id, progress, completed_ms FROM lv
-- name: daily_report_with_names
SELECT f.actor_id, n.name AS first_name, n.surname AS last_name,
       f.training_ms, f.last_use_s, f.global_progress, f.known_rules, f.total_rules
FROM figures f
LEFT JOIN (
    SELECT email, name, surname FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY surname ASC NULLS LAST, name ASC NULLS LAST) AS rn
        FROM learner_accounts
    ) WHERE rn = 1
) n ON n.email = CASE WHEN ends_with(f.actor_id, '@partner') THEN left(f.actor_id, length(f.actor_id) - 8)
                      WHEN ends_with(f.actor_id, '@demo') THEN left(f.actor_id, length(f.actor_id) - 5)
                      WHEN ends_with(f.actor_id, '@lsf') THEN left(f.actor_id, length(f.actor_id) - 4) END
