SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       coalesce(o.days_since_prior_order, 0.0) AS days_since_prior_order,
       (o.days_since_prior_order IS NULL)::INT AS is_first_order,
       day_name, load_date, batch_id
FROM $current_orders AS o
LEFT JOIN $weekdays USING (order_dow)
