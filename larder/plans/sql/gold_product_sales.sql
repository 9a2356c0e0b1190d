SELECT product_id, product_name, count(*) AS total_sales, avg(reordered) AS reorder_rate
FROM $gold_order_fact
GROUP BY product_id, product_name
