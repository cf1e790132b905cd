strftime(event_ts, '%Y') AS "year", strftime(event_ts, '%m') AS "month",
strftime(event_ts, '%d') AS "day", strftime(event_ts, '%H') AS "hour"
