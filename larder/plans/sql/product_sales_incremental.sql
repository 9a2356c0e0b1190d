SELECT product_id, count(*) FILTER (sign = 1) AS total_sales, sum(sign)::BIGINT AS sales_change,
       avg(reordered) FILTER (sign = 1) AS reorder_rate
FROM (
    SELECT product_id, reordered, 1 AS sign FROM $gold_order_fact
    UNION ALL
    SELECT product_id, reordered, -1 FROM $fact_before_last_delivery
)
GROUP BY product_id
