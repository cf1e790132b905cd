SELECT lag(slot) OVER (ORDER BY slot) + INTERVAL 5 MINUTES AS gap_start, slot AS gap_end,
    date_diff('minute', gap_start, gap_end) // 5 AS missed_slots, rows_after
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, landed_at) AS slot, count(*) AS rows_after
    FROM bronze_events
    GROUP BY ALL
)
QUALIFY missed_slots > 0
