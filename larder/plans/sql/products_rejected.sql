SELECT *,
       (product_id IS NULL)::INT AS product_id_missing,
       (try_cast(aisle_id AS INT) IS NULL
        OR NOT regexp_full_match(aisle_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
       )::INT AS aisle_id_invalid_format,
       (try_cast(department_id AS INT) IS NULL
        OR NOT regexp_full_match(department_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
       )::INT AS department_id_invalid_format
FROM bronze_products
WHERE product_id_missing + aisle_id_invalid_format + department_id_invalid_format > 0
