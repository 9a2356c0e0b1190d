SELECT file_name, column_name, table_name, documented_type,
       count(cells.column_name) - count(text) AS null_count,
       count(text) - count(*) FILTER (
           regexp_full_match(text, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
           AND CASE documented_type WHEN 'int' THEN try_cast(text AS INT) IS NOT NULL
                                    WHEN 'bigint' THEN try_cast(text AS BIGINT) IS NOT NULL
                                    ELSE try_cast(text AS INT) IN (0, 1) END
       ) AS misfit_count
FROM $dictionary_entries
JOIN $bronze_columns USING (table_name, column_name)
LEFT JOIN $bronze_cells AS cells USING (table_name, column_name)
WHERE documented_type IN ('int', 'bigint', 'boolean') AND actual_type IN ('int', 'bigint', 'string')
GROUP BY file_name, column_name, table_name, documented_type
