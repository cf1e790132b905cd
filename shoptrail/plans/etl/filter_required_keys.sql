SELECT * FROM ({{raw_records}})
WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL
    AND session_id IS NOT NULL AND event_type IS NOT NULL
