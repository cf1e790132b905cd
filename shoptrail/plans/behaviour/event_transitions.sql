WITH steps AS (
    SELECT event_type, lag(event_type) OVER in_order AS type_before,
        lead(event_type) OVER in_order AS type_after
    FROM event_history
    WHERE event_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_type)
)
SELECT from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM (
    SELECT type_before AS from_type, event_type AS to_type FROM steps
    UNION ALL
    SELECT event_type, NULL FROM steps WHERE type_after IS NULL
)
GROUP BY from_type, to_type
