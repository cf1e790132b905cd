-- The hours that get a forecast, and the revenue that each really had.
WITH purchases AS (SELECT * FROM event_history WHERE event_type = 'purchase'),
hours AS (
    SELECT category,
        unnest(range(TIMESTAMP '2025-12-23', TIMESTAMP '2025-12-30', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT category FROM purchases WHERE event_ts < TIMESTAMP '2025-12-23')
    WHERE category IS NOT NULL
)
SELECT hours.category, hour_start, coalesce(sum(price * quantity), 0) AS actual_revenue
FROM hours
LEFT JOIN purchases
    ON purchases.category = hours.category AND date_trunc('hour', event_ts) = hour_start
GROUP BY ALL
