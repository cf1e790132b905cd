WITH records AS ({{raw_records}})
SELECT date_trunc('hour', landed_at) AS landing_hour, "year", "month", "day", "hour",
    date_diff('hour', date_trunc('hour', event_ts), date_trunc('hour', landed_at)) AS hours_late,
    count(*) AS row_count
FROM ({{cleaned_records}})
GROUP BY ALL
