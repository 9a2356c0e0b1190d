WITH
bronze_aisles AS (
    SELECT * FROM bronze_aisles UNION ALL SELECT * FROM $ingest_aisles
),
bronze_departments AS (
    SELECT * FROM bronze_departments UNION ALL SELECT * FROM $ingest_departments
),
bronze_products AS (
    SELECT * FROM bronze_products UNION ALL SELECT * FROM $ingest_products
),
bronze_orders AS (
    SELECT * FROM bronze_orders UNION ALL SELECT * FROM $ingest_orders
),
bronze_order_products AS (
    SELECT * FROM bronze_order_products UNION ALL SELECT * FROM $ingest_order_products
)
SELECT 'bronze' AS layer, 'aisles' AS table_name, count(*) AS row_count FROM bronze_aisles
UNION ALL SELECT 'bronze', 'departments', count(*) FROM bronze_departments
UNION ALL SELECT 'bronze', 'products', count(*) FROM bronze_products
UNION ALL SELECT 'bronze', 'orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze', 'order_products', count(*) FROM bronze_order_products
UNION ALL SELECT 'silver', 'aisles', count(*) FROM $silver_aisles
UNION ALL SELECT 'silver', 'departments', count(*) FROM $silver_departments
UNION ALL SELECT 'silver', 'products', count(*) FROM $silver_products
UNION ALL SELECT 'silver', 'orders', count(*) FROM $silver_orders
UNION ALL SELECT 'silver', 'order_products', count(*) FROM $silver_order_products
UNION ALL SELECT 'gold', 'order_fact', count(*) FROM $gold_order_fact
UNION ALL SELECT 'gold', 'product_sales', count(*) FROM $gold_product_sales
UNION ALL SELECT 'gold', 'demand_by_time', count(*) FROM $gold_demand_by_time
UNION ALL SELECT 'gold', 'basket_size', count(*) FROM $gold_basket_size
