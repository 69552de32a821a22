SELECT seq, actor_id, event_id, ts_ms FROM answers
