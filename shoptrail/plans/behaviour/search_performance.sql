SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users,
    count(*) FILTER (followed) AS followed_searches, followed_searches / searches AS follow_rate
FROM (
    SELECT term, user_id, EXISTS (
        SELECT 1 FROM event_history AS seen
        WHERE seen.event_type = 'page_view'
            AND seen.user_id = asked.user_id AND seen.session_id = asked.session_id
            AND seen.event_ts > asked.event_ts
            AND seen.event_ts <= asked.event_ts + INTERVAL 5 MINUTES
    ) AS followed
    FROM ({{typed_searches}}) AS asked
)
GROUP BY term
