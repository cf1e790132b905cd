-- The users who get recommendations, with the products that they met before and after the cut-off.
SELECT user_id,
    list(DISTINCT product_id) FILTER (event_ts < TIMESTAMP '2025-12-23') AS past,
    coalesce(list(DISTINCT product_id) FILTER (event_ts >= TIMESTAMP '2025-12-23'), []) AS later
FROM event_history
WHERE event_type IN ('page_view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL
GROUP BY user_id
HAVING past IS NOT NULL
