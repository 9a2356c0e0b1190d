SELECT DISTINCT ON (aisle_id) aisle_id, name AS aisle
FROM (SELECT *, lower(trim(aisle, ' ')) AS name FROM bronze_aisles)
WHERE aisle_id IS NOT NULL
ORDER BY aisle_id, batch_id DESC, name
