SELECT quantity AS raw_quantity, price AS raw_price,
    CASE WHEN quantity >= 0 THEN quantity END AS quantity,
    CASE WHEN price >= 0 THEN price END AS price,
    sum(records)::BIGINT AS records
FROM ({{cast_measures}})
GROUP BY ALL
