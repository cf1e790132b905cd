SELECT "timestamp", user_id, session_id, event_type, product_id, quantity, price, category,
    search_query, {{landing_minute_keys}}
FROM ({{parsed_lines}})
WHERE verdict <> 'blank'
