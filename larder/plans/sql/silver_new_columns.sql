WITH bronze_orders AS (
    SELECT * EXCLUDE (order_channel), min(order_channel) AS order_channel
    FROM (FROM bronze_orders UNION ALL BY NAME FROM $landed_orders)
    GROUP BY ALL
)
SELECT * FROM $silver_orders
JOIN (SELECT order_id, order_channel FROM $current_orders) USING (order_id)
