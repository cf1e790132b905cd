SELECT user_id, visit_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS total_events, count(DISTINCT session_id) AS session_ids,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM ({{visit_events}})
GROUP BY ALL
