-- Users' events cut into sessions at pauses of more than 30 minutes.
WITH marked AS (
    SELECT user_id, ts, event_id, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, list(event_id ORDER BY ts, event_id) AS event_ids
FROM numbered GROUP BY user_id, session
