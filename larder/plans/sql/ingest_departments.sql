SELECT max(as_bigint) FILTER (name = 'department_id') AS department_id,
       max(text) FILTER (name = 'department') AS department,
       load_date, batch_id
FROM $landing_cells
WHERE entity = 'departments'
GROUP BY line_id, load_date, batch_id
