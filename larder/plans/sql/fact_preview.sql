SELECT * FROM $gold_order_fact ORDER BY order_id, product_id LIMIT 20
