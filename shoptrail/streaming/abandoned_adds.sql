SELECT DISTINCT user_id, session_id, product_id, event_ts AS added_at,
    event_ts + INTERVAL 60 MINUTES AS due_at
FROM event_history AS added
WHERE event_type = 'add_to_cart' AND event_ts IS NOT NULL AND product_id IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM event_history AS settling
        WHERE settling.event_type IN ('purchase', 'remove_from_cart')
            AND settling.user_id = added.user_id AND settling.session_id = added.session_id
            AND settling.product_id = added.product_id
            AND settling.event_ts BETWEEN added.event_ts AND added.event_ts + INTERVAL 60 MINUTES
    )
