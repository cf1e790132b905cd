-- What each partition holds, before and after compaction alike, and how many loads fed it.
WITH records AS ({{raw_records}})
SELECT "year", "month", "day", "hour", count(*) AS row_count, sum(revenue) AS total_revenue,
    count(DISTINCT date_trunc('hour', landed_at)) AS landing_hours
FROM ({{cleaned_records}})
GROUP BY ALL
