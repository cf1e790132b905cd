WITH RECURSIVE views AS (
    SELECT product_id, lead(product_id)
        OVER (PARTITION BY user_id, session_id ORDER BY event_ts, product_id) AS target
    FROM event_history
    WHERE event_type = 'page_view' AND event_ts IS NOT NULL AND product_id IS NOT NULL
), edges AS (
    SELECT product_id, target, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS weight
    FROM views
    WHERE target <> product_id
    GROUP BY product_id, target
), ranks AS (
    SELECT 0 AS step, product_id, count(*) FILTER (target <> product_id) = 0 AS is_dead_end,
        1 / count(*) OVER () AS score
    FROM views
    GROUP BY product_id
    UNION ALL
    SELECT step + 1, product_id, is_dead_end,
        (0.15 + 0.85 * sum(CASE WHEN is_dead_end THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0)
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(weight * score) AS received
        FROM ranks JOIN edges USING (product_id)
        GROUP BY target
    ) ON target = product_id
    WHERE step < 20
)
SELECT product_id, score FROM ranks WHERE step = 20
