-- The rows that differ between the tables old_fact and new_fact of the enclosing statement.
SELECT *, 'inserted' AS change_type FROM new_fact ANTI JOIN old_fact USING (order_id, product_id)
UNION ALL
SELECT *, 'deleted' FROM old_fact ANTI JOIN new_fact USING (order_id, product_id)
UNION ALL
SELECT *, 'updated'
FROM (FROM new_fact EXCEPT FROM old_fact) SEMI JOIN old_fact USING (order_id, product_id)
