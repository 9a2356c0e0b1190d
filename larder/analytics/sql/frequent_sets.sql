WITH RECURSIVE items AS (
    SELECT * FROM (SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM $basket_items)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(20, baskets / 500)
),
held (order_id, products, baskets) AS (
    SELECT order_id, [product_id], baskets FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_id), items.baskets
    FROM held JOIN items USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(20, items.baskets / 500)
)
SELECT products, baskets, count(*) AS order_count FROM held GROUP BY products, baskets
