SELECT event_type, count(*) AS records, count(revenue) AS records_with_revenue,
    sum(revenue) AS revenue
FROM ({{silver_transform}})
GROUP BY ALL
