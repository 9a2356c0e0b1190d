SELECT *
FROM bronze_order_products
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY batch_id, add_to_cart_order, reordered, load_date
) = 1
