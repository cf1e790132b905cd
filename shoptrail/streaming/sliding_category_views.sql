SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, category,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM event_history
    WHERE event_type IN ('page_view', 'purchase') AND event_ts IS NOT NULL AND category IS NOT NULL
)
GROUP BY ALL
