-- Per (actor, level) figures of {source}, and the catalog entries.
, lv AS (
    SELECT actor_id, level_id,
           max(coalesce(progress, 0.0)) AS progress,
           min(ts_ms) FILTER (WHERE progress = 1.0) AS completed_ms,
           min(ts_ms) AS first_ms,
           max(progress) FILTER (WHERE progress > 0) AS best_positive
    FROM {source} GROUP BY actor_id, level_id
), catalog AS (
    SELECT unnest(levels).guid AS level_id FROM level_exports
), gp AS (
    SELECT a.actor_id,
           CASE WHEN (SELECT count(*) FROM catalog) = 0 THEN NULL
                ELSE coalesce(s.total, 0.0) / (SELECT count(*) FROM catalog) END AS global_progress
    FROM (SELECT DISTINCT actor_id FROM {source}) a
    LEFT JOIN (
        SELECT actor_id, sum(best_positive) AS total FROM lv
        WHERE best_positive IS NOT NULL AND level_id IN (SELECT level_id FROM catalog)
        GROUP BY actor_id
    ) s ON a.actor_id = s.actor_id
)
