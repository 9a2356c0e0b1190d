SELECT DISTINCT ON (department_id) department_id, name AS department
FROM (SELECT *, lower(trim(department, ' ')) AS name FROM bronze_departments)
WHERE department_id IS NOT NULL
ORDER BY department_id, batch_id DESC, name
