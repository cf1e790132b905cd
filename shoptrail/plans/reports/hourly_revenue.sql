SELECT {{event_hour_keys}},
    sum(price * quantity) AS total_revenue, sum(quantity)::BIGINT AS units_sold,
    count(*) AS purchase_events
FROM event_history
WHERE event_type = 'purchase'
GROUP BY ALL
ORDER BY ALL NULLS LAST
