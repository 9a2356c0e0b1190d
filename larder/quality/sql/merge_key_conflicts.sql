SELECT table_name, batch_id, count(full_key) AS key_count,
       count(full_key) FILTER (copies > 1) AS repeated_keys,
       count(full_key) FILTER (versions > 1) AS conflicting_keys
FROM (
    SELECT table_name, batch_id, full_key, count(*) AS copies, count(DISTINCT cells) AS versions
    FROM $bronze_records
    GROUP BY table_name, batch_id, full_key
)
GROUP BY table_name, batch_id
