SELECT aisle,
       (row_number() OVER (PARTITION BY aisle ORDER BY count(*) DESC, product_id))::INT AS sales_rank,
       product_id, product_name, count(*) AS total_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY aisle) AS aisle_share
FROM $gold_order_fact
GROUP BY aisle, product_id, product_name
QUALIFY sales_rank <= 3
