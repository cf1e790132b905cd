strftime(landed_at, '%Y') AS "year", strftime(landed_at, '%m') AS "month",
strftime(landed_at, '%d') AS "day", strftime(landed_at, '%H') AS "hour",
strftime(landed_at, '%M') AS "minute"
