WITH frequent AS $frequent_sets,
splits AS (
    SELECT *, list_filter(products, lambda product: product <> consequent) AS others
    FROM (SELECT *, unnest(products) AS consequent FROM frequent)
)
SELECT array_to_string(splits.others, ',') AS antecedent, consequent, splits.order_count,
       splits.order_count / given.order_count AS confidence,
       confidence / (alone.order_count / alone.baskets) AS lift
FROM splits
JOIN frequent AS given ON given.products = splits.others
JOIN frequent AS alone ON alone.products = [consequent]
WHERE 4 * splits.order_count >= given.order_count
