SELECT product_id, product_name, count(*) AS row_count, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch, count(*) OVER (PARTITION BY product_id) AS variants
FROM bronze_products
GROUP BY product_id, product_name
