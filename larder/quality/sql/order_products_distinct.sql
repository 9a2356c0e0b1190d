SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS copies
FROM bronze_order_products
GROUP BY ALL
