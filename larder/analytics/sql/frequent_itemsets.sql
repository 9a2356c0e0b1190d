SELECT array_to_string(products, ',') AS itemset, len(products)::INT AS item_count, order_count,
       order_count / baskets AS support
FROM $frequent_sets
