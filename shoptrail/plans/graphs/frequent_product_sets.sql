WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, session_id, product_id FROM event_history
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT (user_id, session_id)) AS all_baskets FROM bought
), contained AS (
    SELECT DISTINCT user_id, session_id, []::VARCHAR[] AS products FROM bought
    UNION ALL
    SELECT user_id, session_id, list_append(products, product_id)
    FROM contained JOIN bought USING (user_id, session_id)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(2, all_baskets / 5000) FROM total)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT all_baskets FROM total) AS support
FROM contained
WHERE len(products) >= 2
GROUP BY products
