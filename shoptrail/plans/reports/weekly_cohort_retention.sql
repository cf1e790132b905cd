WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS active_week
    FROM event_history
    WHERE event_ts IS NOT NULL
), members AS (
    SELECT user_id, min(active_week) AS cohort_week,
        count(*) OVER (PARTITION BY min(active_week)) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS week_offset, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, week_offset, cohort_users
