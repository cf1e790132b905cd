WITH steps AS (
    SELECT *, event_type IS DISTINCT FROM lag(event_type)
        OVER (PARTITION BY user_id, session_id ORDER BY event_ts, event_type) AS is_step
    FROM event_history
    WHERE event_ts IS NOT NULL
), paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_ts, event_type) FILTER (is_step) AS path,
        sum(price * quantity) FILTER (event_type = 'purchase') AS revenue
    FROM steps
    GROUP BY user_id, session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INTEGER AS path_rank, path,
    count(*) AS sessions, coalesce(sum(revenue), 0) AS revenue
FROM paths
GROUP BY path
QUALIFY path_rank <= 50
