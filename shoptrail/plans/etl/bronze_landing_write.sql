SELECT * EXCLUDE (landed_at), {{landing_minute_keys}}
FROM ({{raw_records}})
