SELECT field, json_type, declared, count(*) AS records,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ({{line_members}})
GROUP BY ALL
