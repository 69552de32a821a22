-- Sessions of {source} at a {timeout} ms inactivity timeout; CTE names start with {p}.
, {p}gaps AS (
    SELECT seq, actor_id, event_id, ts_ms,
           ts_ms - lag(ts_ms) OVER (PARTITION BY actor_id ORDER BY ts_ms, event_id, seq) AS gap_ms
    FROM {source}
), {p}flagged AS (
    SELECT *, CASE WHEN gap_ms > {timeout} THEN 1 ELSE 0 END AS new_session FROM {p}gaps
), {p}sess AS (
    SELECT *, (sum(new_session) OVER (PARTITION BY actor_id ORDER BY ts_ms, event_id, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS session_idx
    FROM {p}flagged
), {p}durations AS (
    SELECT actor_id, session_idx, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
           max(ts_ms) - min(ts_ms) AS duration_ms, count(*) AS answers
    FROM {p}sess GROUP BY actor_id, session_idx
), {p}summary AS (
    SELECT actor_id, count(*) AS session_count, avg(duration_ms) AS avg_session_ms,
           sum(duration_ms)::BIGINT AS total_session_ms,
           (floor(avg(duration_ms)) * count(*))::BIGINT AS training_ms,
           min(start_ms) AS first_ms, max(end_ms) AS last_ms,
           floor(max(end_ms) / 1000)::BIGINT AS last_use_s
    FROM {p}durations GROUP BY actor_id
)
