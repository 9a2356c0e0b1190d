SELECT batch_id FROM bronze_aisles
UNION SELECT batch_id FROM bronze_departments
UNION SELECT batch_id FROM bronze_products
UNION SELECT batch_id FROM bronze_orders
UNION SELECT batch_id FROM bronze_order_products
