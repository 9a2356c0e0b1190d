SELECT file_name, document, document ->> 'tabela' AS table_name
FROM (
    SELECT file_name, CASE WHEN json_valid(json_text) THEN json_text END::JSON AS document
    FROM data_dictionaries
)
WHERE (document ->> 'camada') = 'bronze' AND (document ->> 'tabela') IN $table_names
