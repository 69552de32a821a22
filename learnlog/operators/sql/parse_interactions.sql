SELECT seq, event_id, actor_id, level_id, rule_id, exercise_id, correct, progress, ts_ms FROM parsed
