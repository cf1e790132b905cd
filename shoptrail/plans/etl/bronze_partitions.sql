SELECT "year", "month", "day", "hour", "minute", count(*) AS records,
    count(*) FILTER (coalesce(
        "timestamp", user_id, session_id, event_type, product_id, quantity, price, category,
        search_query
    ) IS NULL) AS empty_records
FROM ({{staging_table_scan}})
GROUP BY ALL
