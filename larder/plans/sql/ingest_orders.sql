SELECT * EXCLUDE (order_channel) FROM $landed_orders
