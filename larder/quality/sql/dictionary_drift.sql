SELECT file_name, column_name, table_name, documented_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing'
            WHEN entries.file_name IS NULL THEN 'undocumented'
            WHEN documented_type = actual_type THEN 'ok'
            ELSE 'type_differs' END AS status
FROM $dictionary_entries AS entries
FULL JOIN (FROM $bronze_dictionaries JOIN $bronze_columns USING (table_name))
    USING (file_name, column_name, table_name)
