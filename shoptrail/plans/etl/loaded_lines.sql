-- The Silver table after all landed lines are loaded, in one run or in many.
WITH records AS ({{parsed_lines}})
SELECT * EXCLUDE (landed_at) FROM ({{cleaned_records}})
