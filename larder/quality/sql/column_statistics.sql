SELECT table_name, column_name, count(text) AS value_count,
       avg(number) AS mean, stddev_samp(number) AS stddev,
       min(number) AS min_number, max(number) AS max_number,
       min(text) FILTER (actual_type = 'string') AS min_text,
       max(text) FILTER (actual_type = 'string') AS max_text
FROM (
    SELECT *, CASE WHEN actual_type <> 'string' THEN try_cast(text AS DOUBLE) END AS number
    FROM $bronze_columns
    LEFT JOIN $bronze_cells USING (table_name, column_name)
    WHERE column_name NOT IN ('load_date', 'batch_id')
)
GROUP BY table_name, column_name
