WITH fact AS (FROM $gold_order_fact JOIN $silver_products USING (product_id)),
used (table_name, used_in_fact) AS (
    SELECT 'aisles', count(DISTINCT aisle_id) FROM fact
    UNION ALL SELECT 'departments', count(DISTINCT department_id) FROM fact
    UNION ALL SELECT 'products', count(DISTINCT product_id) FROM fact
    UNION ALL SELECT 'orders', count(DISTINCT order_id) FROM fact
    UNION ALL SELECT 'order_products', count(*) FROM fact
),
records AS (FROM $table_names LEFT JOIN $bronze_records USING (table_name)),
valid (table_name, valid_rows, silver_rows) AS (
    SELECT table_name, count(full_key), count(DISTINCT full_key)
    FROM records WHERE table_name <> 'products' GROUP BY table_name
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT product_id) FROM $valid_products
)
SELECT table_name, bronze_rows, bronze_rows - valid_rows AS rejected_rows,
       valid_rows - silver_rows AS superseded_rows, silver_rows, used_in_fact
FROM (SELECT table_name, count(cells) AS bronze_rows FROM records GROUP BY table_name)
JOIN valid USING (table_name)
JOIN used USING (table_name)
