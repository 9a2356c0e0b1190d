SELECT product_id, total_sales, row_number() OVER by_sales AS sales_rank,
       (sum(total_sales) OVER by_sales)::BIGINT AS cumulative_sales,
       sum(total_sales) OVER by_sales / sum(total_sales) OVER () AS cumulative_share
FROM $gold_product_sales
WINDOW by_sales AS (ORDER BY total_sales DESC, product_id)
