SELECT DISTINCT user_id, session_id, product_id,
    seen.event_ts AS viewed_at, bought.event_ts AS purchased_at
FROM event_history AS seen JOIN event_history AS bought USING (user_id, session_id, product_id)
WHERE seen.event_type = 'page_view' AND bought.event_type = 'purchase'
    AND bought.event_ts BETWEEN seen.event_ts AND seen.event_ts + INTERVAL 30 MINUTES
