SELECT "timestamp" AS raw_timestamp, {{parsed_time}} AS event_ts, count(*) AS records
FROM ({{filter_required_keys}})
GROUP BY ALL
