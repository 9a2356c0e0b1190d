SELECT load_date, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT order_id) AS order_count
FROM bronze_order_products
GROUP BY load_date
