SELECT {{event_hour_keys}},
    sum(price * quantity) AS total_revenue, sum(quantity)::BIGINT AS units_sold,
    count(*) AS purchase_events, CAST(max(landed_at) AS DATE) AS last_batch
FROM ({{history_and_arrivals}})
WHERE event_type = 'purchase'
GROUP BY ALL
