SELECT DISTINCT * EXCLUDE (landed_at) FROM bronze_events
