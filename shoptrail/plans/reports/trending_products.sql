WITH daily AS (
    SELECT CAST(event_ts AS DATE) AS event_day, product_id, count(*) AS views
    FROM event_history
    WHERE event_type = 'page_view' AND event_ts IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT today.*, coalesce(yesterday.views, 0) AS previous_views,
        today.views - previous_views AS gain
    FROM daily AS today
    LEFT JOIN daily AS yesterday
        ON yesterday.product_id = today.product_id AND yesterday.event_day = today.event_day - 1
)
SELECT event_day,
    row_number() OVER (PARTITION BY event_day ORDER BY gain DESC, product_id)::INTEGER
        AS trend_rank,
    product_id, views, previous_views, gain
FROM gains
WHERE gain > 0
QUALIFY trend_rank <= 10
