WITH reprocessed AS (
    SELECT *
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND load_date = (SELECT max(load_date) FROM bronze_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_id DESC, user_id, eval_set, order_number, order_dow, order_hour_of_day,
                 days_since_prior_order
    ) = 1
)
SELECT * FROM bronze_orders WHERE load_date NOT IN (SELECT load_date FROM reprocessed)
UNION ALL
SELECT * FROM reprocessed
