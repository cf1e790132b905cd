SELECT file_id, line_no, landed_at, verdict AS reason, raw_line
FROM ({{parsed_lines}})
WHERE verdict NOT IN ('blank', 'kept')
