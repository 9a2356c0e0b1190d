SELECT table_name, column_name,
       replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS actual_type
FROM (
    SELECT 'aisles' AS table_name, * FROM (DESCRIBE bronze_aisles)
    UNION ALL SELECT 'departments' AS table_name, * FROM (DESCRIBE bronze_departments)
    UNION ALL SELECT 'products' AS table_name, * FROM (DESCRIBE bronze_products)
    UNION ALL SELECT 'orders' AS table_name, * FROM (DESCRIBE bronze_orders)
    UNION ALL SELECT 'order_products' AS table_name, * FROM (DESCRIBE bronze_order_products)
)
