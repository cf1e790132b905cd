SELECT hour_start, revenue,
    sum(revenue) OVER (PARTITION BY CAST(hour_start AS DATE) ORDER BY hour_start) AS day_to_date,
    sum(revenue) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING) AS trailing_24h,
    coalesce(sum(revenue) OVER (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    ), 0) AS week_before
FROM ({{trading_hours}})
