WITH shapes AS (
    SELECT event_ts, event_type, event AS whole_row,
        CASE
            WHEN event_type = 'search' THEN ['search_query']
            WHEN event_type = 'page_view' THEN ['product_id', 'category']
            WHEN event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
                THEN ['product_id', 'category', 'quantity', 'price']
        END AS needed,
        list_where(
            ['product_id', 'quantity', 'price', 'category', 'search_query'],
            [product_id IS NOT NULL, quantity IS NOT NULL, price IS NOT NULL,
             category IS NOT NULL, search_query IS NOT NULL]
        ) AS filled
    FROM event_history AS event
)
SELECT CAST(event_ts AS DATE) AS event_day, event_type, needed IS NOT NULL AS known_type,
    count(*) AS row_count,
    count(*) FILTER (NOT list_has_all(filled, needed)) AS missing_rows,
    count(*) FILTER (NOT list_has_all(needed, filled)) AS surplus_rows,
    count(*) - count(DISTINCT whole_row) AS repeated_rows
FROM shapes
GROUP BY ALL
