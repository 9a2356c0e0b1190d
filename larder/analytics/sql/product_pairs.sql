WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM $basket_items
    QUALIFY baskets >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b
FROM items AS a
JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 5
