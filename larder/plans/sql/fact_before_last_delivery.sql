WITH last_delivery AS (SELECT max(batch_id) FROM $deliveries),
bronze_aisles AS (FROM bronze_aisles WHERE batch_id < (FROM last_delivery)),
bronze_departments AS (FROM bronze_departments WHERE batch_id < (FROM last_delivery)),
bronze_products AS (FROM bronze_products WHERE batch_id < (FROM last_delivery)),
bronze_orders AS (FROM bronze_orders WHERE batch_id < (FROM last_delivery)),
bronze_order_products AS (FROM bronze_order_products WHERE batch_id < (FROM last_delivery))
SELECT * FROM $gold_order_fact
