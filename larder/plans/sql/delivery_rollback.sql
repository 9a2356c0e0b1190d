WITH
withdrawn AS (FROM $deliveries ORDER BY batch_id DESC LIMIT 1 OFFSET 1),
old_fact AS $gold_order_fact,
new_fact AS (
    WITH
    bronze_aisles AS (FROM bronze_aisles ANTI JOIN withdrawn USING (batch_id)),
    bronze_departments AS (FROM bronze_departments ANTI JOIN withdrawn USING (batch_id)),
    bronze_products AS (FROM bronze_products ANTI JOIN withdrawn USING (batch_id)),
    bronze_orders AS (FROM bronze_orders ANTI JOIN withdrawn USING (batch_id)),
    bronze_order_products AS (FROM bronze_order_products ANTI JOIN withdrawn USING (batch_id))
    SELECT * FROM $gold_order_fact
)
SELECT * FROM $fact_changes
