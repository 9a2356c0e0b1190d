SELECT user_id, product_id, count(*) AS times_bought, min(position) AS first_position,
       max(position) AS last_position, user_orders - max(position) AS orders_since_last,
       count(*) / user_orders AS order_share, avg(add_to_cart_order) AS mean_cart_position
FROM $silver_order_products
JOIN $sequenced_orders USING (order_id)
GROUP BY user_id, product_id, user_orders
