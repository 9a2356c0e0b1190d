-- Every bronze product row that has an id and two 32-bit integer keys, with the keys typed.
SELECT product_id, product_name,
       try_cast(aisle_id AS BIGINT) AS aisle_id, try_cast(department_id AS BIGINT) AS department_id,
       load_date, batch_id
FROM bronze_products AS raw
WHERE product_id IS NOT NULL
  AND regexp_full_match(raw.aisle_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
  AND regexp_full_match(raw.department_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
  AND try_cast(raw.aisle_id AS INT) IS NOT NULL
  AND try_cast(raw.department_id AS INT) IS NOT NULL
