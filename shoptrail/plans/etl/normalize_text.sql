SELECT event_type AS raw_event_type, category AS raw_category,
    lower(trim(event_type, ' ')) AS event_type, trim(category, ' ') AS category, count(*) AS records
FROM ({{filter_required_keys}})
GROUP BY ALL
