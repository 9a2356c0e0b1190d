SELECT table_name, 'bronze' AS layer, TIMESTAMP '2026-01-02 00:00:00' AS run_ts,
       count(cells) AS total_records, count(cells) - count(DISTINCT cells) AS duplicates,
       widths.column_count
FROM (
    SELECT table_name, (count(*) - 2)::INT AS column_count FROM $bronze_columns GROUP BY table_name
) AS widths
LEFT JOIN $bronze_records USING (table_name)
GROUP BY table_name, widths.column_count
