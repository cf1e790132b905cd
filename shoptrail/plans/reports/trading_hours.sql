WITH hourly AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, sum(price * quantity) AS revenue
    FROM event_history
    WHERE event_type = 'purchase' AND event_ts IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT trading_day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT CAST(hour_start AS DATE) AS trading_day FROM hourly)
)
SELECT hour_start, coalesce(revenue, 0) AS revenue FROM hours LEFT JOIN hourly USING (hour_start)
