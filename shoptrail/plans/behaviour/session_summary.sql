SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS total_events,
    {{type_counts}},
    count(DISTINCT product_id) AS products,
    coalesce(sum(price * quantity) FILTER (event_type = 'purchase'), 0) AS revenue
FROM event_history
GROUP BY ALL
