WITH added AS (
    SELECT *, max(event_ts) FILTER (event_type = 'add_to_cart')
        OVER (PARTITION BY user_id, session_id, product_id) AS last_add
    FROM event_history
    WHERE event_ts IS NOT NULL AND product_id IS NOT NULL
), items AS (
    SELECT last_add, bool_or(event_type = 'purchase') AS purchased,
        bool_or(event_type = 'remove_from_cart') AND NOT purchased AS removed,
        NOT purchased AND NOT removed AS abandoned,
        max(price * quantity) FILTER (event_type = 'add_to_cart') AS value
    FROM added
    WHERE event_ts >= last_add
    GROUP BY user_id, session_id, product_id, last_add
)
SELECT CAST(last_add AS DATE) AS event_day, count(*) AS cart_items,
    count(*) FILTER (purchased) AS purchased_items, count(*) FILTER (removed) AS removed_items,
    count(*) FILTER (abandoned) AS abandoned_items,
    coalesce(sum(value) FILTER (abandoned), 0) AS abandoned_value,
    abandoned_items / cart_items AS abandonment_rate
FROM items
GROUP BY event_day
