SELECT field, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM (
    SELECT *, count(value) OVER (PARTITION BY field, value) AS frequency
    FROM bronze_events UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (landed_at))))
)
GROUP BY field
