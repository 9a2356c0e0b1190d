SELECT max(as_bigint) FILTER (name = 'aisle_id') AS aisle_id,
       max(text) FILTER (name = 'aisle') AS aisle,
       load_date, batch_id
FROM $landing_cells
WHERE entity = 'aisles'
GROUP BY line_id, load_date, batch_id
