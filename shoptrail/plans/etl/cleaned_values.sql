-- The complete rows of the relation "records", with their values normalised and typed.
SELECT * REPLACE (
        lower(trim(event_type, ' ')) AS event_type,
        trim(category, ' ') AS category,
        CASE WHEN quantity >= 0 THEN quantity END AS quantity,
        CASE WHEN price >= 0 THEN price END AS price
    ),
    {{parsed_time}} AS event_ts
FROM (SELECT * REPLACE ({{parsed_measures}}) FROM records)
WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL
    AND session_id IS NOT NULL AND event_type IS NOT NULL
