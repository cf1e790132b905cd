SELECT product_id, listed.category AS catalog_category, count(event_type) AS event_count,
    count(event_type) - count(event.category) AS uncategorised_events,
    count(*) FILTER (event.category <> listed.category) AS mismatched_events,
    CASE
        WHEN listed.category IS NULL THEN 'unlisted'
        WHEN event_count = 0 THEN 'unseen'
        WHEN mismatched_events > 0 THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM event_history AS event FULL JOIN product_catalog AS listed USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, listed.category
