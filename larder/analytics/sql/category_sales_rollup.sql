SELECT CASE grouping(department, aisle) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
                                        ELSE 'total' END AS rollup_level,
       department, aisle, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count, avg(reordered) AS reorder_rate
FROM $gold_order_fact
GROUP BY ROLLUP (department, aisle)
HAVING count(*) > 0
