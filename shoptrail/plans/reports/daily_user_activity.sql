SELECT CAST(event_ts AS DATE) AS event_day, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions, count(*) AS total_events
FROM event_history
GROUP BY ALL
ORDER BY ALL NULLS LAST
