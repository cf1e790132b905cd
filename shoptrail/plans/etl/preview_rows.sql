SELECT * FROM ({{silver_transform}})
ORDER BY ALL NULLS LAST
LIMIT 5
