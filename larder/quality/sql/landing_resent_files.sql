SELECT file_id, entity, file_name, first_value(file_name) OVER alike AS original_file_name,
       len(content) AS line_count
FROM (SELECT file_id, list_sort(list(line_text)) AS content FROM $landing_records GROUP BY file_id)
JOIN landing_files USING (file_id)
WINDOW alike AS (PARTITION BY entity, header_line, content ORDER BY arrived_at, file_id)
QUALIFY row_number() OVER alike > 1
