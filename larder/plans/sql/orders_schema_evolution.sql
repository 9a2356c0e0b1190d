SELECT batch_id, order_channel, count(*) AS row_count
FROM (
    SELECT batch_id, NULL::VARCHAR AS order_channel FROM bronze_orders
    UNION ALL
    SELECT batch_id, fields[list_position(names, 'order_channel')]
    FROM $landing_records
    WHERE entity = 'orders'
)
GROUP BY batch_id, order_channel
