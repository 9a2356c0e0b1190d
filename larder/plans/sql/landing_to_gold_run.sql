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
SELECT * FROM $gold_product_sales
