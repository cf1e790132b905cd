SELECT "year", "month", "day", "hour", count(*) AS row_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_events, sum(revenue) AS total_revenue
FROM ({{loaded_lines}})
GROUP BY ALL
