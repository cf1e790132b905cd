WITH records AS ({{raw_records}})
SELECT "year", "month", "day", "hour",
    count(*) FILTER (landed_at < TIMESTAMP '2025-12-31 06:00:00') AS rows_before,
    count(*) AS rows_after, sum(revenue) AS revenue_after
FROM ({{cleaned_records}})
WHERE landed_at < TIMESTAMP '2025-12-31 06:00:00' OR event_date = DATE '2025-12-30'
GROUP BY ALL
