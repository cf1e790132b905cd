WITH RECURSIVE views AS (
    SELECT product_id, coalesce(lead(event_type) OVER in_order = 'purchase', false) AS sold,
        lead(product_id) OVER in_order AS target
    FROM event_history
    WHERE event_type IN ('page_view', 'purchase')
        AND event_ts IS NOT NULL AND product_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_type, product_id)
    QUALIFY event_type = 'page_view'
), pages AS (
    SELECT product_id, count(*) AS views, avg(sold::INTEGER) AS direct_probability
    FROM views
    GROUP BY product_id
), reach AS (
    SELECT 0 AS step, product_id, 0::DOUBLE AS chance FROM pages
    UNION ALL
    SELECT here.step + 1, here.product_id,
        avg(CASE WHEN sold THEN 1 ELSE coalesce(ahead.chance, 0) END)
    FROM reach AS here
    JOIN views USING (product_id)
    LEFT JOIN reach AS ahead ON ahead.product_id = views.target
    WHERE here.step < 15
    GROUP BY here.step, here.product_id
)
SELECT pages.*, chance AS reach_probability FROM pages JOIN reach USING (product_id) WHERE step = 15
