SELECT CAST(landed_at AS DATE) AS landing_day,
    count(*) AS total_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict = 'malformed') AS malformed_lines,
    count(object) - count("timestamp") AS null_timestamp,
    count(object) - count(user_id) AS null_user_id,
    count(object) - count(session_id) AS null_session_id,
    count(object) - count(event_type) AS null_event_type,
    count(*) FILTER (verdict LIKE 'missing%') AS dropped_rows,
    count(*) FILTER (verdict = 'kept') AS kept_rows,
    count(*) FILTER (verdict = 'kept' AND event_ts IS NULL) AS unreadable_times,
    count(raw_quantity) FILTER (verdict = 'kept' AND (quantity >= 0) IS NOT TRUE)
        AS nulled_quantities,
    count(raw_price) FILTER (verdict = 'kept' AND (price >= 0) IS NOT TRUE) AS nulled_prices
FROM (
    SELECT quantity AS raw_quantity, price AS raw_price, * REPLACE ({{parsed_measures}}),
        {{parsed_time}} AS event_ts
    FROM ({{parsed_lines}})
)
GROUP BY ALL
