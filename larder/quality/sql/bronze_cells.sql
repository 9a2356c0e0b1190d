-- Every value of every bronze table as text, with its column.
SELECT 'aisles' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_aisles)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'departments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_departments)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_products)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_orders)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_order_products)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
