-- The point by which each user is put in a segment.
SELECT user_id,
    avg((event_type = 'page_view')::INTEGER) AS view_share,
    avg((event_type = 'add_to_cart')::INTEGER) AS add_share,
    avg((event_type = 'remove_from_cart')::INTEGER) AS remove_share,
    avg((event_type = 'purchase')::INTEGER) AS purchase_share,
    avg((event_type = 'search')::INTEGER) AS search_share
FROM event_history
WHERE event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'purchase', 'search')
GROUP BY user_id
