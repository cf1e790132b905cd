SELECT *, (revenue - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT hour_start, revenue, count(*) OVER baseline AS baseline_days,
        avg(revenue) OVER baseline AS baseline_mean,
        stddev_samp(revenue) OVER baseline AS baseline_stddev
    FROM ({{trading_hours}})
    WINDOW baseline AS (
        PARTITION BY hour(hour_start) ORDER BY hour_start
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE baseline_days >= 7 AND baseline_stddev >= 0.01 AND abs(z_score) > 3
