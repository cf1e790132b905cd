SELECT quantity AS raw_quantity, price AS raw_price, {{parsed_measures}}, count(*) AS records
FROM ({{filter_required_keys}})
GROUP BY ALL
