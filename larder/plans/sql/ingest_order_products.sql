SELECT max(as_bigint) FILTER (name = 'order_id') AS order_id,
       max(as_bigint) FILTER (name = 'product_id') AS product_id,
       max(as_int) FILTER (name = 'add_to_cart_order') AS add_to_cart_order,
       max(as_int) FILTER (name = 'reordered') AS reordered,
       load_date, batch_id
FROM $landing_cells
WHERE entity = 'order_products'
GROUP BY line_id, load_date, batch_id
