SELECT order_hour_of_day, order_dow, count(*) AS line_count
FROM $gold_order_fact
GROUP BY order_hour_of_day, order_dow
