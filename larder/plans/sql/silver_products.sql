SELECT DISTINCT ON (product_id) *
FROM $valid_products
ORDER BY product_id, batch_id DESC, product_name, aisle_id, department_id, load_date
