WITH bronze_orders AS (SELECT * FROM bronze_orders UNION ALL SELECT * FROM $ingest_orders)
SELECT * FROM $silver_orders
