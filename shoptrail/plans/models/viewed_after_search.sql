-- The searches that get a predicted category, and the category that was really viewed next.
SELECT s.user_id, s.session_id, s.event_ts, s.search_query,
    first(v.category ORDER BY v.event_ts, v.category) AS viewed_category
FROM event_history AS s
LEFT JOIN event_history AS v
    ON v.user_id = s.user_id AND v.session_id = s.session_id
    AND v.event_type = 'page_view' AND v.category IS NOT NULL
    AND v.event_ts > s.event_ts AND v.event_ts <= s.event_ts + INTERVAL 5 MINUTE
WHERE s.event_type = 'search' AND trim(s.search_query, ' ') <> ''
    AND s.event_ts >= TIMESTAMP '2025-12-23'
GROUP BY ALL
