SELECT * FROM $gold_order_fact
