SELECT factor, factor_value, count(*) AS line_count, avg(reordered) AS reorder_rate
FROM (
    SELECT reordered, unnest(['cart_position', 'hour', 'weekday', 'gap_days']) AS factor,
           unnest([add_to_cart_order, order_hour_of_day, order_dow,
                   CASE WHEN days_since_prior_order BETWEEN 0 AND 365
                        THEN floor(days_since_prior_order)::INT END]) AS factor_value
    FROM $silver_order_products
    JOIN $current_orders USING (order_id)
)
GROUP BY factor, factor_value
