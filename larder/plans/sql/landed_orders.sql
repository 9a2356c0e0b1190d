SELECT max(as_bigint) FILTER (name = 'order_id') AS order_id,
       max(as_bigint) FILTER (name = 'user_id') AS user_id,
       max(text) FILTER (name = 'eval_set') AS eval_set,
       max(as_int) FILTER (name = 'order_number') AS order_number,
       max(as_int) FILTER (name = 'order_dow') AS order_dow,
       max(as_int) FILTER (name = 'order_hour_of_day') AS order_hour_of_day,
       max(as_double) FILTER (name = 'days_since_prior_order') AS days_since_prior_order,
       load_date, batch_id, max(text) FILTER (name = 'order_channel') AS order_channel
FROM $landing_cells
WHERE entity = 'orders'
GROUP BY line_id, load_date, batch_id
