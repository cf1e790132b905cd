WITH records AS ({{raw_records}})
SELECT * EXCLUDE (landed_at) FROM ({{cleaned_records}})
