-- The text columns quantity and price read as numbers, for a REPLACE list.
CASE WHEN regexp_full_match(quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN TRY_CAST(trunc(TRY_CAST(quantity AS DOUBLE)) AS INTEGER) END AS quantity,
CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS price
