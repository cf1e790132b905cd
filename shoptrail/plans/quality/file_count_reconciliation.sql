SELECT file_id, object_key, event_count AS reported_events,
    count(*) FILTER (verdict <> 'blank') AS landed_records,
    count(*) FILTER (verdict = 'kept') AS kept_rows,
    CASE
        WHEN object_key IS NULL THEN 'no_receipt'
        WHEN event_count IS NULL THEN 'unreported'
        WHEN landed_records = event_count THEN 'complete'
        WHEN landed_records = 0 THEN 'lost'
        WHEN landed_records < event_count THEN 'short'
        ELSE 'excess'
    END AS status
FROM upload_receipts FULL JOIN ({{parsed_lines}}) USING (file_id)
GROUP BY file_id, object_key, event_count
