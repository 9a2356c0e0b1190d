SELECT order_id, user_id, row_number() OVER in_sequence AS position,
       count(*) OVER (PARTITION BY user_id) AS user_orders,
       sum(CASE WHEN days_since_prior_order BETWEEN 0 AND 365 THEN days_since_prior_order ELSE 0 END)
           OVER in_sequence AS day
FROM $current_orders
WHERE user_id IS NOT NULL AND order_number IS NOT NULL
WINDOW in_sequence AS (PARTITION BY user_id ORDER BY order_number, order_id)
