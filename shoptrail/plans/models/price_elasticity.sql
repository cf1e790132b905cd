WITH days AS (
    SELECT product_id, count(*) FILTER (event_type = 'page_view') AS views,
        count(*) FILTER (event_type = 'add_to_cart' AND price > 0) AS adds,
        avg(price) FILTER (event_type = 'add_to_cart' AND price > 0) AS mean_price
    FROM event_history
    WHERE event_ts IS NOT NULL
    GROUP BY product_id, CAST(event_ts AS DATE)
), centred AS (
    SELECT product_id,
        ln(mean_price) - avg(ln(mean_price)) OVER (PARTITION BY product_id) AS x,
        ln(adds / views) - avg(ln(adds / views)) OVER (PARTITION BY product_id) AS y
    FROM days
    WHERE views > 0 AND adds > 0
)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS points,
    CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN product_catalog USING (product_id)
GROUP BY category
