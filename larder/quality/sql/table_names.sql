SELECT DISTINCT table_name FROM $bronze_columns
