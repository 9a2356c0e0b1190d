SELECT order_id, user_id, previous_order_id, len(list_intersect(basket, basket_before)) AS kept,
       len(basket) - kept AS added, len(basket_before) - kept AS dropped,
       kept / (kept + added + dropped) AS jaccard
FROM (
    SELECT *, lag(order_id) OVER in_sequence AS previous_order_id,
           lag(basket) OVER in_sequence AS basket_before
    FROM (SELECT order_id, list(product_id) AS basket FROM $basket_items GROUP BY order_id)
    JOIN $sequenced_orders USING (order_id)
    WINDOW in_sequence AS (PARTITION BY user_id ORDER BY position)
)
WHERE previous_order_id IS NOT NULL
