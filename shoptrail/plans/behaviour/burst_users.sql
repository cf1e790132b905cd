SELECT user_id, max(burst) AS peak_events,
    first(event_ts ORDER BY burst DESC, event_ts) AS peak_at, count(*) AS total_events
FROM (
    SELECT user_id, event_ts,
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING)
            AS burst
    FROM event_history
    WHERE event_ts IS NOT NULL
)
GROUP BY user_id
HAVING peak_events >= 20
