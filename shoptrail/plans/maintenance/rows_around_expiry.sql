-- Per calendar day, the raw and the cleaned rows before and after the older files expire.
WITH records AS ({{parsed_lines}}),
    counted AS (
        SELECT CAST(landed_at AS DATE) AS calendar_day, landed_at,
            verdict <> 'blank' AS is_raw, false AS is_cleaned
        FROM records
        UNION ALL
        SELECT event_date, landed_at, false, true FROM ({{cleaned_records}})
    )
SELECT calendar_day, count(*) FILTER (is_raw) AS raw_before,
    count(*) FILTER (is_raw AND landed_at >= TIMESTAMP '2026-01-01') AS raw_after,
    count(*) FILTER (is_cleaned AND landed_at < TIMESTAMP '2026-01-01') AS cleaned_before,
    count(*) FILTER (is_cleaned) AS cleaned_after
FROM counted
GROUP BY ALL
