-- The size of each table that holds orders or their lines, and the lines that gold accounts for.
SELECT 'bronze' AS layer, 'orders' AS table_name, count(*) AS row_count, NULL::BIGINT AS line_total
FROM bronze_orders
UNION ALL SELECT 'bronze', 'order_products', count(*), NULL FROM bronze_order_products
UNION ALL SELECT 'quarantine', 'orders', count(*), NULL FROM bronze_orders WHERE order_id IS NULL
UNION ALL SELECT 'quarantine', 'order_products', count(*), NULL
FROM bronze_order_products WHERE order_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'silver', 'orders', count(*), NULL FROM $silver_orders
UNION ALL SELECT 'silver', 'order_products', count(*), NULL FROM $silver_order_products
UNION ALL SELECT 'gold', 'order_fact', count(*), count(*) FROM $gold_order_fact
UNION ALL SELECT 'gold', 'product_sales', count(*), coalesce(sum(total_sales), 0)::BIGINT
FROM $gold_product_sales
UNION ALL SELECT 'gold', 'demand_by_time', count(*), coalesce(sum(line_count), 0)::BIGINT
FROM $gold_demand_by_time
UNION ALL SELECT 'gold', 'basket_size', count(*), coalesce(sum(line_count), 0)::BIGINT
FROM $gold_basket_size
