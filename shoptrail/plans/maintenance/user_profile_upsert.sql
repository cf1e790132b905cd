SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS total_events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price * quantity) FILTER (event_type = 'purchase'), 0) AS revenue,
    last(product_id ORDER BY event_ts, product_id)
        FILTER (event_type = 'page_view' AND event_ts IS NOT NULL AND product_id IS NOT NULL)
        AS last_viewed_product,
    CASE count(landed_at) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS change_kind
FROM ({{history_and_arrivals}})
GROUP BY user_id
