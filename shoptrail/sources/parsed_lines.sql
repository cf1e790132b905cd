-- Each landed line with its declared fields as text, and what the load makes of it.
SELECT *,
    CASE
        WHEN regexp_full_match(raw_line, '[\s\v]*') THEN 'blank'
        WHEN object IS NULL THEN 'malformed'
        WHEN "timestamp" IS NULL THEN 'missing_timestamp'
        WHEN user_id IS NULL THEN 'missing_user_id'
        WHEN session_id IS NULL THEN 'missing_session_id'
        WHEN event_type IS NULL THEN 'missing_event_type'
        ELSE 'kept'
    END AS verdict
FROM (
    SELECT *,
        CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
            AS object,
        object ->> 'timestamp' AS "timestamp",
        object ->> 'user_id' AS user_id,
        object ->> 'session_id' AS session_id,
        object ->> 'event_type' AS event_type,
        object ->> 'product_id' AS product_id,
        object ->> 'quantity' AS quantity,
        object ->> 'price' AS price,
        object ->> 'category' AS category,
        object ->> 'search_query' AS search_query
    FROM bronze_lines
)
