SELECT * FROM (
    SELECT order_id, product_id,
           CASE WHEN (order_id IN (SELECT order_id FROM bronze_orders)) IS NOT TRUE THEN 'no_order'
                WHEN (product_id IN (SELECT product_id FROM bronze_products)) IS NOT TRUE
                    THEN 'no_product'
                WHEN aisle_id IS NULL THEN 'invalid_product'
                WHEN (department_id IN (SELECT department_id FROM bronze_departments)) IS NOT TRUE
                    THEN 'no_department'
                WHEN (aisle_id IN (SELECT aisle_id FROM bronze_aisles)) IS NOT TRUE
                    THEN 'no_aisle' END AS reason
    FROM $silver_order_products
    LEFT JOIN $silver_products USING (product_id)
)
WHERE reason IS NOT NULL
