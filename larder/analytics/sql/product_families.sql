WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM $product_pairs
    WHERE 10 * pair_orders >= orders_a + orders_b - pair_orders
),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM $basket_items
    UNION
    SELECT target, origin FROM reached JOIN links ON source = product_id WHERE origin < target
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
