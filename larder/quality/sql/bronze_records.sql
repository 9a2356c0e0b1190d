-- Every bronze row of every table: its key (null if incomplete) and its delivered values as text.
SELECT 'aisles' AS table_name, batch_id,
       CASE WHEN aisle_id IS NOT NULL THEN [aisle_id] END AS full_key,
       [UNPACK(COLUMNS(* EXCLUDE (load_date, batch_id))::VARCHAR)] AS cells
FROM bronze_aisles
UNION ALL
SELECT 'departments' AS table_name, batch_id,
       CASE WHEN department_id IS NOT NULL THEN [department_id] END AS full_key,
       [UNPACK(COLUMNS(* EXCLUDE (load_date, batch_id))::VARCHAR)] AS cells
FROM bronze_departments
UNION ALL
SELECT 'products' AS table_name, batch_id,
       CASE WHEN product_id IS NOT NULL THEN [product_id] END AS full_key,
       [UNPACK(COLUMNS(* EXCLUDE (load_date, batch_id))::VARCHAR)] AS cells
FROM bronze_products
UNION ALL
SELECT 'orders' AS table_name, batch_id,
       CASE WHEN order_id IS NOT NULL THEN [order_id] END AS full_key,
       [UNPACK(COLUMNS(* EXCLUDE (load_date, batch_id))::VARCHAR)] AS cells
FROM bronze_orders
UNION ALL
SELECT 'order_products' AS table_name, batch_id,
       CASE WHEN order_id IS NOT NULL AND product_id IS NOT NULL THEN [order_id, product_id] END AS full_key,
       [UNPACK(COLUMNS(* EXCLUDE (load_date, batch_id))::VARCHAR)] AS cells
FROM bronze_order_products
