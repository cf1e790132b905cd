-- The stored events and the cleaned feed together. Only the latter have a landed_at.
WITH records AS ({{raw_records}})
SELECT * FROM event_history
UNION ALL BY NAME
SELECT * EXCLUDE (event_date, revenue, "year", "month", "day", "hour") FROM ({{cleaned_records}})
