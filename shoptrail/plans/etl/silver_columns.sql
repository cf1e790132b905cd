event_ts, CAST(event_ts AS DATE) AS event_date, user_id, session_id, event_type,
product_id, quantity, price, category, search_query,
CASE WHEN event_type = 'purchase' THEN price * quantity END AS revenue,
{{event_hour_keys}}
