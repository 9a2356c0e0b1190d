SELECT table_name, batch_id, count(*) FILTER (of_key = 1) AS new_keys,
       count(*) FILTER (of_values = 1) - new_keys AS new_values,
       count(*) FILTER (of_values > 1) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, full_key ORDER BY batch_id) AS of_key,
           row_number() OVER (PARTITION BY table_name, cells ORDER BY batch_id) AS of_values
    FROM $bronze_records
    WHERE full_key IS NOT NULL
)
GROUP BY table_name, batch_id
