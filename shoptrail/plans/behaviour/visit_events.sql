-- Each timed event with the number of its visit.
SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_no
FROM (
    SELECT *, coalesce(
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
            + INTERVAL 30 MINUTES,
        true
    ) AS starts_visit
    FROM event_history
    WHERE event_ts IS NOT NULL
)
