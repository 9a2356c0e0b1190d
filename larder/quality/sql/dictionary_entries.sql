SELECT DISTINCT ON (file_name, column_name)
       file_name, entry ->> 'nome' AS column_name, table_name,
       lower(entry ->> 'tipo') AS documented_type
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (SELECT *, json_extract(document, '$.colunas[*]') AS entries FROM $bronze_dictionaries)
)
WHERE column_name IS NOT NULL
ORDER BY file_name, column_name, position
