-- The Silver table with four more columns, which only the lines landed in 2026 fill.
WITH records AS ({{parsed_lines}})
SELECT {{silver_columns}},
    CASE WHEN json_type(later, '$.device.kind') = 'VARCHAR' THEN later ->> '$.device.kind' END
        AS device_kind,
    CASE WHEN json_type(later, '$.device.width') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(later ->> '$.device.width' AS INTEGER) END AS device_width,
    CASE WHEN json_type(later, '$.tags') = 'ARRAY' AND ['VARCHAR'] @> json_type(later, '$.tags[*]')
        THEN later ->> '$.tags[*]' END AS tags,
    CASE WHEN json_type(later, '$.is_test') = 'BOOLEAN' THEN (later ->> '$.is_test') = 'true' END
        AS is_test
FROM (
    SELECT *, CASE WHEN landed_at >= TIMESTAMP '2026-01-01' THEN object END AS later
    FROM ({{cleaned_values}})
)
