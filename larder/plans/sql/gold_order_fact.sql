SELECT order_id, user_id, product_id, product_name, department, aisle,
       order_hour_of_day, order_dow, day_name, reordered
FROM $silver_order_products
JOIN $silver_orders USING (order_id)
JOIN $silver_products USING (product_id)
JOIN $silver_departments USING (department_id)
JOIN $silver_aisles USING (aisle_id)
