SELECT event_day, category,
    CAST(row_number() OVER (shelf ORDER BY view_count DESC, product_id) AS INTEGER) AS product_rank,
    product_id, view_count, view_count / sum(view_count) OVER shelf AS view_share
FROM (
    SELECT CAST(event_ts AS DATE) AS event_day, category, product_id, count(*) AS view_count
    FROM event_history
    WHERE event_type = 'page_view' AND product_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY event_day, category)
QUALIFY product_rank <= 3
