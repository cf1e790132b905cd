-- What the verification must find right after a full load.
SELECT "year", "month", "day", "hour", count(*) AS landed_rows, count(*) AS stored_rows,
    'equal' AS status
FROM ({{loaded_lines}})
GROUP BY ALL
