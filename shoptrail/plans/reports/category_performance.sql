SELECT CAST(event_ts AS DATE) AS event_day, category, count(*) AS total_events,
    {{type_counts}}
FROM event_history
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY ALL NULLS LAST
