SELECT *
FROM $silver_order_products
WHERE batch_id = (SELECT max(batch_id) FROM bronze_order_products)
