-- The counts of each batch, when every landing day is loaded as one batch.
SELECT row_number() OVER (ORDER BY CAST(landed_at AS DATE)) - 1 AS batch,
    count(*) FILTER (verdict <> 'blank') AS records_read,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'kept') AS rows_written,
    count(*) FILTER (verdict LIKE 'missing%') AS incomplete
FROM ({{parsed_lines}})
GROUP BY CAST(landed_at AS DATE)
