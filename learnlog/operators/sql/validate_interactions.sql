SELECT seq, event_id, actor_id, level_id, raw, reason FROM parsed WHERE reason IS NOT NULL
