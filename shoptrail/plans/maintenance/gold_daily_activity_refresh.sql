SELECT CAST(event_ts AS DATE) AS event_day, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions, count(*) AS total_events,
    count(landed_at) > 0 AS refreshed
FROM ({{history_and_arrivals}})
GROUP BY ALL
