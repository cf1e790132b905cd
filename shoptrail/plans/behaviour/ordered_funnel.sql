WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'page_view')
        OVER (PARTITION BY user_id, session_id, product_id) AS first_view
    FROM event_history
    WHERE event_ts IS NOT NULL AND product_id IS NOT NULL
), sessions AS (
    SELECT product_id,
        min(event_ts) FILTER (event_type = 'add_to_cart') AS first_add,
        max(event_ts) FILTER (event_type = 'purchase') AS last_purchase
    FROM viewed
    WHERE event_ts >= first_view
    GROUP BY user_id, session_id, product_id
)
SELECT product_id, count(*) AS viewed_sessions, count(first_add) AS added_sessions,
    count(*) FILTER (last_purchase >= first_add) AS purchased_sessions,
    purchased_sessions / viewed_sessions AS completion_rate
FROM sessions
GROUP BY product_id
