WITH
erased AS (SELECT order_id FROM $silver_orders SEMI JOIN erasure_requests USING (user_id)),
afterwards AS (
    WITH
    bronze_orders AS (
        FROM bronze_orders
        ANTI JOIN erased USING (order_id) ANTI JOIN erasure_requests USING (user_id)
    ),
    bronze_order_products AS (FROM bronze_order_products ANTI JOIN erased USING (order_id))
    SELECT * FROM $personal_row_counts
)
SELECT layer, table_name, at_first.row_count AS rows_before, afterwards.row_count AS rows_after,
       afterwards.line_total
FROM $personal_row_counts AS at_first JOIN afterwards USING (layer, table_name)
