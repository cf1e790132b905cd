-- The sessions that get a propensity score, and whether each went on to a purchase.
SELECT user_id, session_id,
    coalesce(
        max(event_ts) FILTER (event_type = 'purchase') > min(event_ts) + INTERVAL 120 SECOND, false
    ) AS purchased
FROM event_history
GROUP BY user_id, session_id
HAVING min(event_ts) >= TIMESTAMP '2025-12-23'
