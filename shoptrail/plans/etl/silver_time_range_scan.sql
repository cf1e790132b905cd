SELECT event_ts, CAST(event_ts AS DATE) AS event_date, * EXCLUDE (event_ts),
    CASE WHEN event_type = 'purchase' THEN price * quantity END AS revenue,
    {{event_hour_keys}}
FROM event_history
WHERE event_ts >= TIMESTAMP '2025-11-28 18:30:00' AND event_ts < TIMESTAMP '2025-12-02 06:15:00'
