SELECT CAST(event_ts AS DATE) AS event_day, sum(stored)::BIGINT AS rows_before,
    sum(offered)::BIGINT AS rows_offered, count(*) FILTER (stored = 0) AS rows_inserted,
    rows_before + rows_inserted AS rows_after
FROM (
    SELECT * EXCLUDE (landed_at), count(*) - count(landed_at) AS stored, count(landed_at) AS offered
    FROM ({{history_and_arrivals}})
    GROUP BY ALL
)
GROUP BY event_day
