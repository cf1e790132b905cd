SELECT file_id, first_value(file_id) OVER copies AS original_file_id, line_count, landed_at,
    first_value(landed_at) OVER copies AS original_landed_at
FROM (
    SELECT file_id, list(raw_line ORDER BY line_no) AS content, count(*) AS line_count,
        min(landed_at) AS landed_at
    FROM bronze_lines
    GROUP BY file_id
)
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
