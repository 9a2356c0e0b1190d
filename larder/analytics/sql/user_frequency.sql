SELECT user_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       count(*) / count(DISTINCT order_id) AS mean_basket, avg(reordered) AS reorder_rate
FROM $gold_order_fact
WHERE user_id IS NOT NULL
GROUP BY user_id
