WITH active AS (
    SELECT *, active_day = min(active_day) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS active_day FROM event_history)
)
SELECT event_day,
    count(*) FILTER (is_first AND active_day = event_day) AS new_users,
    count(*) FILTER (active_day = event_day) AS daily_users,
    count(DISTINCT user_id) FILTER (active_day > event_day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT active_day AS event_day FROM active)
JOIN active ON active_day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
