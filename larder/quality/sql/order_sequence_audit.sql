SELECT user_id, count(*) AS order_count, count(*) - count(number) AS bad_numbers,
       count(number) - count(DISTINCT number) AS repeated_numbers,
       coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers,
       count(*) FILTER ((number = 1 AND days_since_prior_order IS NOT NULL)
                        OR (number > 1 AND days_since_prior_order IS NULL)) AS first_order_mismatches
FROM (SELECT *, CASE WHEN order_number >= 1 THEN order_number END AS number FROM $current_orders)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING bad_numbers + repeated_numbers + missing_numbers + first_order_mismatches > 0
