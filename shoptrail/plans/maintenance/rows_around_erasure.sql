-- Per hour partition, the rows before and after the crawlers are erased and the feed is added.
SELECT {{event_hour_keys}},
    count(*) FILTER (landed_at IS NULL) AS rows_before,
    count(*) FILTER (landed_at IS NULL AND is_erased) AS rows_erased,
    count(*) FILTER (landed_at IS NOT NULL AND is_erased) AS rows_blocked,
    count(*) FILTER (NOT is_erased) AS rows_after,
    sum(price * quantity) FILTER (NOT is_erased AND event_type = 'purchase') AS revenue_after
FROM (
    SELECT *, user_id IN (SELECT user_id FROM ({{burst_users}})) AS is_erased
    FROM ({{history_and_arrivals}})
)
GROUP BY ALL
