-- The non-blank lines of the delivered .csv files, with their fields and their header's names.
WITH texts AS (
    SELECT line_text AS text FROM landing_lines
    UNION
    SELECT header_line FROM landing_files
),
split AS (
    SELECT text, list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) AS fields
    FROM texts
)
SELECT line_id, line_text, file_id, entity, file_name, batch_id, arrived_at::DATE AS load_date,
       header.fields AS names, record.fields AS fields
FROM landing_lines
JOIN landing_files USING (file_id)
JOIN split AS header ON header.text = header_line
JOIN split AS record ON record.text = line_text
WHERE file_name LIKE '%.csv' AND trim(line_text, ' ') <> ''
