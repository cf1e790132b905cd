-- The column "timestamp" read as an ISO 8601 date and time in UTC.
CASE WHEN regexp_full_match(
    "timestamp", ' *\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)? *'
) THEN make_timestamp(epoch_us(TRY_CAST(
    trim("timestamp", ' ') || CASE WHEN regexp_matches("timestamp", ':.*[Z+-]') THEN '' ELSE 'Z' END
    AS TIMESTAMPTZ
))) END
