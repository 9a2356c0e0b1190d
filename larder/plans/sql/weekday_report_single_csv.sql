SELECT order_dow, weekdays.day_name, count(order_id) AS order_count,
       count(*) FILTER (is_first_order = 1) AS first_orders
FROM $weekdays AS weekdays
LEFT JOIN $silver_orders USING (order_dow)
GROUP BY order_dow, weekdays.day_name
