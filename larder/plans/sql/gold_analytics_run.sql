SELECT 'product_sales' AS table_name, count(*) AS row_count,
       coalesce(sum(total_sales), 0)::BIGINT AS line_total
FROM $gold_product_sales
UNION ALL
SELECT 'demand_by_time', count(*), coalesce(sum(line_count), 0)::BIGINT FROM $gold_demand_by_time
UNION ALL
SELECT 'basket_size', count(*), coalesce(sum(line_count), 0)::BIGINT FROM $gold_basket_size
