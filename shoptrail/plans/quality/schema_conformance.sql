WITH objects AS (
    SELECT file_id, line_no, bool_or(NOT declared) AS has_extra_key,
        bool_or(declared AND json_type <> 'null' AND NOT CASE field
            WHEN 'quantity'
                THEN json_type = 'integer' AND TRY_CAST(value::VARCHAR AS INTEGER) IS NOT NULL
            WHEN 'price' THEN json_type IN ('integer', 'fraction')
            ELSE json_type = 'string'
        END) AS has_wrong_type
    FROM ({{line_members}})
    GROUP BY ALL
)
SELECT file_id,
    count(*) FILTER (verdict <> 'blank') AS records,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (has_wrong_type) AS wrong_type,
    count(*) FILTER (has_extra_key) AS extra_keys,
    malformed + wrong_type + extra_keys = 0 AS conforms
FROM ({{parsed_lines}}) LEFT JOIN objects USING (file_id, line_no)
GROUP BY file_id
