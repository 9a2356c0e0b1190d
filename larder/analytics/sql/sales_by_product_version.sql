WITH versions AS $product_history
SELECT order_id, line.product_id, batch_id,
       v.version_no, v.product_name, v.aisle_id, v.department_id,
       (v.aisle_id <> now.aisle_id OR v.department_id <> now.department_id)::INT AS moved_since
FROM $silver_order_products AS line
LEFT JOIN versions AS v
    ON v.product_id = line.product_id
   AND v.from_batch <= batch_id AND coalesce(v.to_batch > batch_id, true)
LEFT JOIN versions AS now ON now.product_id = line.product_id AND now.to_batch IS NULL
