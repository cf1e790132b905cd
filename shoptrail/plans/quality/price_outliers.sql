SELECT event_ts, user_id, session_id, product_id, quantity, price, median_price
FROM event_history
JOIN (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM event_history
    WHERE price > 0
    GROUP BY product_id
) USING (product_id)
WHERE event_type = 'purchase' AND (price > 3 * median_price OR 3 * price < median_price)
