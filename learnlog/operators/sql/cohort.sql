-- Cohort of 2024-01-16 (UTC midnight 1705363200000 ms), tenant '@lsf'.
, cohort AS (
    SELECT DISTINCT actor_id FROM answers
    WHERE ts_ms > 1705363200000 AND ts_ms < 1705363200000 + 86400000 AND ends_with(actor_id, '@lsf')
), history AS (
    SELECT * FROM answers WHERE actor_id IN (SELECT actor_id FROM cohort)
)
