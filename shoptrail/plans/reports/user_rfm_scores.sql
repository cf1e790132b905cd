SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_day) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY buying_sessions) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT user_id, CAST(max(event_ts) AS DATE) AS last_purchase_day,
        count(DISTINCT session_id) AS buying_sessions,
        coalesce(sum(round(price * 100)::BIGINT * quantity), 0)::BIGINT AS spend_cents
    FROM event_history
    WHERE event_type = 'purchase' AND event_ts IS NOT NULL
    GROUP BY ALL
)
