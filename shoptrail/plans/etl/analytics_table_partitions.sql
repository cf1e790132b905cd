SELECT {{event_hour_keys}},
    count(*) AS row_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM event_history
GROUP BY ALL
