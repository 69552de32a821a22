SELECT DATE '1970-01-01' + (ts_ms // 86400000)::INTEGER AS day, t.tenant,
       count(DISTINCT actor_id) AS active_actors
FROM answers
JOIN (VALUES ('@lsf'), ('@partner'), ('@demo')) AS t(tenant) ON ends_with(actor_id, t.tenant)
WHERE ts_ms % 86400000 <> 0
GROUP BY ALL
