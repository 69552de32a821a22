-- The report's flat columns per actor (needs sessions, levels and mastery).
, figures AS (
    SELECT s.actor_id, s.training_ms, s.last_use_s, g.global_progress, r.known_rules, r.total_rules
    FROM summary s JOIN gp g ON s.actor_id = g.actor_id JOIN rule_totals r ON s.actor_id = r.actor_id
)
