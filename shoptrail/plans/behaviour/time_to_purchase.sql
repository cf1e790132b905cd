WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'page_view')
        OVER (PARTITION BY user_id, product_id) AS first_view
    FROM event_history
    WHERE event_ts IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT product_id,
        min(epoch_us(event_ts) - epoch_us(first_view)) FILTER (event_type = 'purchase') / 1000000
            AS delay
    FROM viewed
    WHERE event_ts >= first_view
    GROUP BY user_id, product_id
), categories AS (
    SELECT category, count(*) AS viewed_pairs, count(delay) AS bought_pairs,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM pairs LEFT JOIN product_catalog USING (product_id)
    GROUP BY category
)
SELECT category, viewed_pairs, bought_pairs,
    delays[(50 * bought_pairs + 99) // 100] AS median_seconds,
    delays[(90 * bought_pairs + 99) // 100] AS p90_seconds
FROM categories
