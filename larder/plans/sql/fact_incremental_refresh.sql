WITH old_fact AS $fact_before_last_delivery, new_fact AS $gold_order_fact
SELECT * FROM $fact_changes
