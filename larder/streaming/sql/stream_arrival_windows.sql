SELECT entity, date_trunc('hour', arrived_at) AS window_start, count(*) AS line_count,
       count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
       sum(strlen(line_text))::BIGINT AS byte_count
FROM landing_lines
JOIN landing_files USING (file_id)
WHERE file_name LIKE '%.csv'
GROUP BY entity, window_start
