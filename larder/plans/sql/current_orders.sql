-- The bronze row that counts for each order, with its gap as delivered.
SELECT *
FROM bronze_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY batch_id DESC, user_id, eval_set, order_number, order_dow, order_hour_of_day,
             days_since_prior_order, load_date
) = 1
