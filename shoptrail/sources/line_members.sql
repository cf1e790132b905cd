-- One row per top-level key of each line that is a JSON object.
SELECT file_id, line_no, landed_at, field,
    field IN ('timestamp', 'user_id', 'session_id', 'event_type', 'product_id',
              'quantity', 'price', 'category', 'search_query') AS declared,
    json_extract(object, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value,
    CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'fraction'
        ELSE lower(json_type(value))
    END AS json_type
FROM (SELECT *, unnest(json_keys(object)) AS field FROM ({{parsed_lines}}))
