-- Each cart is replayed event by event; a null change stands for a purchase.
SELECT user_id, product_id,
    list_reduce(
        list_prepend(0, changes), lambda units, change: coalesce(greatest(units + change, 0), 0)
    ) AS units,
    last_added_at
FROM (
    SELECT user_id, product_id,
        list(
            CASE event_type WHEN 'add_to_cart' THEN 1 WHEN 'remove_from_cart' THEN -1 END
                * coalesce(quantity, 0)::BIGINT
            ORDER BY event_ts, event_type = 'purchase', event_type
        ) AS changes,
        max(event_ts) FILTER (event_type = 'add_to_cart') AS last_added_at
    FROM event_history
    WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
        AND event_ts IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
)
WHERE units > 0
