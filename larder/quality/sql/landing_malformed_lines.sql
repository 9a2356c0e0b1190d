WITH bad_numbers AS (
    SELECT line_id
    FROM $landing_cells
    JOIN $bronze_columns ON table_name = entity AND column_name = name
    WHERE text IS NOT NULL
      AND CASE actual_type WHEN 'int' THEN as_int IS NULL
                           WHEN 'bigint' THEN as_bigint IS NULL
                           WHEN 'double' THEN as_double IS NULL END
)
SELECT line_id, entity, file_name,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
                THEN 'broken_quotes'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN line_id IN (FROM bad_numbers) THEN 'bad_number' END AS reason,
       line_text
FROM $landing_records
WHERE reason IS NOT NULL
