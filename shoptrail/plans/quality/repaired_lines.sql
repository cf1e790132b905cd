-- The rejected lines that are complete once other spellings of their keys count, cleaned.
WITH records AS (
    SELECT * REPLACE (
        coalesce(user_id, object ->> 'userId') AS user_id,
        coalesce(session_id, object ->> 'sessionId') AS session_id,
        coalesce(event_type, object ->> 'eventType') AS event_type
    )
    FROM ({{parsed_lines}})
    WHERE verdict LIKE 'missing%'
)
SELECT {{silver_columns}}, file_id, line_no FROM ({{cleaned_values}})
