SELECT ['day_category', 'day', 'category', 'total'][grouping(event_day, category) + 1] AS level,
    event_day, category, count(*) AS purchase_events, count(DISTINCT user_id) AS buyers,
    sum(quantity)::BIGINT AS units_sold, sum(price * quantity) AS total_revenue
FROM (SELECT *, CAST(event_ts AS DATE) AS event_day FROM event_history)
WHERE event_type = 'purchase'
GROUP BY CUBE (event_day, category)
HAVING count(*) > 0
