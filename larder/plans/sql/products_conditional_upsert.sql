WITH sides AS (
    SELECT *, batch_id = (SELECT max(batch_id) FROM bronze_products) AS is_source
    FROM $valid_products
),
best AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (
        PARTITION BY product_id, is_source
        ORDER BY batch_id DESC, product_name, aisle_id, department_id
    ) = 1
),
actions AS (
    SELECT product_id,
           CASE WHEN bool_and(is_source) THEN 'inserted'
                WHEN NOT bool_or(is_source) THEN 'kept'
                WHEN count(DISTINCT (product_name, aisle_id, department_id)) = 2 THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM best
    GROUP BY product_id
)
SELECT product_id, product_name, aisle_id, department_id, batch_id, merge_action
FROM best
JOIN actions USING (product_id)
WHERE is_source = (merge_action IN ('inserted', 'updated'))
