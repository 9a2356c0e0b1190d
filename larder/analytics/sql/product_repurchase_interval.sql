SELECT product_id, count(*) AS repurchases, avg(days) AS mean_days, median(days) AS median_days
FROM (
    SELECT product_id,
           day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY position) AS days
    FROM $basket_items
    JOIN $sequenced_orders USING (order_id)
)
WHERE days IS NOT NULL
GROUP BY product_id
