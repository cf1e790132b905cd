SELECT product_id,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(adds / nullif(views, 0), 0) AS view_to_add_rate,
    coalesce(purchases / nullif(adds, 0), 0) AS add_to_purchase_rate,
    coalesce(purchases / nullif(views, 0), 0) AS view_to_purchase_rate
FROM event_history
WHERE product_id IS NOT NULL
GROUP BY product_id
