-- The searches whose text is more than spaces, each with its term.
SELECT *, regexp_replace(lower(trim(search_query, ' ')), ' +', ' ', 'g') AS term
FROM event_history
WHERE event_type = 'search' AND trim(search_query, ' ') <> ''
