SELECT *, (row_number() OVER (ORDER BY total_sales DESC, product_id))::INT AS sales_rank
FROM $gold_product_sales
QUALIFY sales_rank <= 100
