SELECT DISTINCT order_id, product_id
FROM bronze_order_products
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
