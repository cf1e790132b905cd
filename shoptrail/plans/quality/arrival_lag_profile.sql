SELECT landing_hour, count(*) AS event_count,
    count(*) FILTER (seconds < 0) AS early_events,
    count(*) FILTER (seconds > 3600) AS late_events,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_lag,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_lag,
    list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(seconds) AS max_lag
FROM (
    SELECT date_trunc('hour', landed_at) AS landing_hour,
        (epoch_us(landed_at) - epoch_us({{parsed_time}})) / 1000000 AS seconds
    FROM ({{raw_records}})
)
WHERE seconds IS NOT NULL
GROUP BY landing_hour
