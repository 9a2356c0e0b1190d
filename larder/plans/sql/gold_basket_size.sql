SELECT order_id, count(*) AS line_count
FROM $gold_order_fact
GROUP BY order_id
