-- The users who get a return score, and whether each came back.
SELECT user_id, max(event_ts) FILTER (event_ts < TIMESTAMP '2025-12-23') AS last_seen,
    bool_or(event_ts >= TIMESTAMP '2025-12-23' AND event_ts < TIMESTAMP '2025-12-30') AS returned
FROM event_history
GROUP BY user_id
HAVING last_seen IS NOT NULL
