-- Rule mastery of {source}: one answer per timestamp (greatest seq wins); right
-- answers with k wrong answers before them form one run, which reaches the last
-- box when it holds 3 answers for k = 0, else least(k + 1, 6).
, dedup AS (
    SELECT actor_id, level_id, rule_id, ts_ms, arg_max(correct, seq) AS correct
    FROM {source} GROUP BY actor_id, level_id, rule_id, ts_ms
), ranked AS (
    SELECT *, sum(CASE WHEN correct THEN 0 ELSE 1 END) OVER (
                  PARTITION BY actor_id, level_id, rule_id ORDER BY ts_ms
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k0
    FROM dedup
), runs AS (
    SELECT actor_id, level_id, rule_id, coalesce(k0, 0) AS k,
           count(*) FILTER (WHERE correct) AS rights,
           count(*) FILTER (WHERE NOT correct) AS wrongs
    FROM ranked GROUP BY actor_id, level_id, rule_id, coalesce(k0, 0)
), per_rule AS (
    SELECT actor_id, level_id, rule_id, sum(wrongs) AS w,
           min(k) FILTER (WHERE rights >= CASE WHEN k = 0 THEN 3 ELSE least(k + 1, 6) END) AS learned_at,
           coalesce(max(rights) FILTER (WHERE wrongs = 0), 0) AS tail
    FROM runs GROUP BY actor_id, level_id, rule_id
), mastery AS (
    SELECT actor_id, level_id, rule_id,
           (CASE WHEN learned_at IS NOT NULL THEN 7
                 WHEN tail = 0 THEN 1
                 WHEN w = 0 THEN 4 + tail
                 ELSE greatest(2, 7 - w) + tail - 1 END)::INTEGER AS final_box,
           coalesce(learned_at, w)::INTEGER AS errors,
           learned_at IS NOT NULL AS learned
    FROM per_rule
), verdicts AS (
    SELECT actor_id, rule_id, count(*) AS levels,
           count(*) FILTER (WHERE learned) AS learned_levels,
           bool_or(learned) FILTER (WHERE pick = 1) AS counted_as
    FROM (
        SELECT m.*, row_number() OVER (PARTITION BY m.actor_id, m.rule_id
                                       ORDER BY l.first_ms DESC, m.level_id DESC) AS pick
        FROM mastery m JOIN lv l ON m.actor_id = l.actor_id AND m.level_id = l.level_id
    ) GROUP BY actor_id, rule_id
), rule_totals AS (
    SELECT actor_id, count(*) FILTER (WHERE counted_as) AS known_rules, count(*) AS total_rules
    FROM verdicts GROUP BY actor_id
)
