SELECT order_id, product_id, user_id, reordered,
       (rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) > 1)::INT
           AS expected_flag
FROM $silver_order_products
JOIN $current_orders USING (order_id)
WHERE user_id IS NOT NULL AND order_number IS NOT NULL
QUALIFY reordered IS DISTINCT FROM expected_flag
