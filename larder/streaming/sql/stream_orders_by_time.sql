SELECT order_hour_of_day, order_dow, count(*) AS order_count,
       count(*) FILTER (days_since_prior_order IS NULL) AS first_orders
FROM $current_orders
GROUP BY order_hour_of_day, order_dow
