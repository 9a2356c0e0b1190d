SELECT line_count AS basket_size, count(*) AS order_count,
       count(*) / sum(count(*)) OVER () AS order_share,
       sum(count(*)) OVER (ORDER BY line_count) / sum(count(*)) OVER () AS cumulative_share
FROM $gold_basket_size
GROUP BY line_count
