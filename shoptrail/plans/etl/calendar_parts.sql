SELECT event_date, "year", "month", "day", "hour", count(*) AS records
FROM ({{silver_transform}})
GROUP BY ALL
