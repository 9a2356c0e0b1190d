WITH key_rules AS (
    SELECT table_name, count(cells) - count(full_key) AS null_key,
           count(full_key) - count(DISTINCT full_key) AS duplicate_key
    FROM $table_names
    LEFT JOIN $bronze_records USING (table_name)
    GROUP BY table_name
),
order_rules AS (
    SELECT 'orders' AS table_name,
           count(*) FILTER (o.user_id IS NULL) AS user_id,
           count(*) FILTER ((o.eval_set IN ('prior', 'train', 'test')) IS NOT TRUE) AS eval_set,
           count(*) FILTER ((o.order_number >= 1) IS NOT TRUE) AS order_number,
           count(*) FILTER ((o.order_dow BETWEEN 0 AND 6) IS NOT TRUE) AS order_dow,
           count(*) FILTER ((o.order_hour_of_day BETWEEN 0 AND 23) IS NOT TRUE) AS order_hour_of_day,
           count(*) FILTER (o.days_since_prior_order < 0 OR NOT isfinite(o.days_since_prior_order))
               AS days_since_prior_order
    FROM bronze_orders AS o
),
line_rules AS (
    SELECT 'order_products' AS table_name,
           count(*) FILTER ((l.add_to_cart_order >= 1) IS NOT TRUE) AS add_to_cart_order,
           count(*) FILTER ((l.reordered IN (0, 1)) IS NOT TRUE) AS reordered
    FROM bronze_order_products AS l
)
SELECT *
FROM (FROM key_rules UNION ALL BY NAME FROM order_rules UNION ALL BY NAME FROM line_rules)
UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE (table_name))))
