-- The split feed under the field names of a raw event.
SELECT event_time AS "timestamp", * EXCLUDE (event_time) FROM bronze_events
