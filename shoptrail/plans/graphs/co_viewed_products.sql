WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (
        SELECT DISTINCT user_id, session_id, product_id FROM event_history
        WHERE event_type = 'page_view' AND product_id IS NOT NULL
    )
)
SELECT one.product_id,
    row_number() OVER (
        PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id
    )::INTEGER AS partner_rank,
    other.product_id AS other_product_id, count(*) AS shared_sessions,
    count(*) / one.sessions AS confidence,
    count(*) / one.sessions / other.sessions
        * (SELECT count(DISTINCT (user_id, session_id)) FROM viewed) AS lift
FROM viewed AS one JOIN viewed AS other USING (user_id, session_id)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.sessions, other.sessions
HAVING count(*) >= 2
QUALIFY partner_rank <= 5
