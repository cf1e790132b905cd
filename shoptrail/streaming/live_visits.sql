SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS total_events,
    coalesce(sum(price * quantity) FILTER (event_type = 'purchase'), 0) AS revenue
FROM ({{visit_events}})
GROUP BY user_id, visit_no
