SELECT (arrived - ordered)::INT AS lag_days, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count
FROM (
    SELECT order_id, min(load_date) AS arrived
    FROM bronze_order_products
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
LEFT JOIN (SELECT order_id, min(load_date) AS ordered FROM bronze_orders GROUP BY order_id)
    USING (order_id)
GROUP BY lag_days
