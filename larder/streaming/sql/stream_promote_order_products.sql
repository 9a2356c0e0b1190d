SELECT * FROM $silver_order_products
