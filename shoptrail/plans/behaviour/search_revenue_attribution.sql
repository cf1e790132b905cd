WITH searches AS ({{typed_searches}})
SELECT term, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    coalesce(sum(price * quantity), 0) AS revenue
FROM (
    SELECT user_id, price, quantity, (
        SELECT first(term ORDER BY searches.event_ts DESC, term) FROM searches
        WHERE searches.user_id = bought.user_id
            AND searches.event_ts BETWEEN bought.event_ts - INTERVAL 24 HOURS AND bought.event_ts
    ) AS term
    FROM event_history AS bought
    WHERE event_type = 'purchase'
)
GROUP BY term
