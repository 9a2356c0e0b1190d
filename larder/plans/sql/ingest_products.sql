SELECT max(as_bigint) FILTER (name = 'product_id') AS product_id,
       max(text) FILTER (name = 'product_name') AS product_name,
       max(text) FILTER (name = 'aisle_id') AS aisle_id,
       max(text) FILTER (name = 'department_id') AS department_id,
       load_date, batch_id
FROM $landing_cells
WHERE entity = 'products'
GROUP BY line_id, load_date, batch_id
