WITH delivered AS (
    SELECT DISTINCT ON (product_id, batch_id) *
    FROM $valid_products
    ORDER BY product_id, batch_id, product_name, aisle_id, department_id
),
changed AS (
    SELECT * FROM delivered
    WINDOW earlier AS (PARTITION BY product_id ORDER BY batch_id)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER earlier
         OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER earlier
         OR department_id IS DISTINCT FROM lag(department_id) OVER earlier
)
SELECT product_id, (row_number() OVER timeline)::INT AS version_no, product_name, aisle_id,
       department_id, batch_id AS from_batch, lead(batch_id) OVER timeline AS to_batch
FROM changed
WINDOW timeline AS (PARTITION BY product_id ORDER BY batch_id)
