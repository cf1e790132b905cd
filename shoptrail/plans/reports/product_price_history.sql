WITH observations AS (
    SELECT product_id, event_ts, max(price) AS price,
        lag(max(price)) OVER (PARTITION BY product_id ORDER BY event_ts) AS price_before
    FROM event_history
    WHERE product_id IS NOT NULL AND event_ts IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, event_ts
), runs AS (
    SELECT product_id, price, min(event_ts) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, count(*) FILTER (price IS DISTINCT FROM price_before)
            OVER (PARTITION BY product_id ORDER BY event_ts) AS run
        FROM observations
    )
    GROUP BY product_id, price, run
)
SELECT product_id, valid_from, lead(valid_from) OVER history AS valid_to, price,
    lag(price) OVER history AS previous_price, observations
FROM runs
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
