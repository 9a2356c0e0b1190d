WITH headers AS (
    SELECT file_id, string_split(header_line, ',') AS names
    FROM landing_files
    WHERE file_name LIKE '%.csv'
)
SELECT file_id, position::INT AS column_position, trim(names[position], '"') AS column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(as_int) = count(text) THEN 'int'
            WHEN count(as_bigint) = count(text) THEN 'bigint'
            WHEN count(as_double) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count
FROM (SELECT *, unnest(generate_series(1, len(names))) AS position FROM headers)
LEFT JOIN $landing_cells USING (file_id, position)
GROUP BY file_id, position, names
