WITH
table_names(entity, table_name) AS (
    VALUES ('aisles', 'corredores'), ('departments', 'departamentos'), ('products', 'produtos'),
           ('orders', 'pedidos'), ('order_products', 'itens_pedido')
),
names(name, new_name) AS (
    VALUES ('aisle_id', 'id_corredor'), ('aisle', 'corredor'), ('department_id', 'id_departamento'),
           ('department', 'nome_departamento'), ('product_id', 'id_produto'),
           ('product_name', 'nome_produto'), ('order_id', 'id_pedido'), ('user_id', 'id_usuario'),
           ('eval_set', 'tipo_conjunto'), ('order_number', 'numero_pedido'),
           ('order_dow', 'dia_semana'), ('order_hour_of_day', 'hora_dia'),
           ('days_since_prior_order', 'dias_desde_ultimo_pedido'), ('day_name', 'nome_dia_semana'),
           ('add_to_cart_order', 'ordem_add_carrinho'), ('reordered', 'flag_recompra'),
           ('load_date', 'dt_carga')
),
aisles AS $silver_aisles,
departments AS $silver_departments,
products AS $silver_products,
orders AS $silver_orders,
order_products AS $silver_order_products,
published AS (
    SELECT table_name, coalesce(new_name, column_name) AS column_name,
           replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int')
               AS actual_type
    FROM (
        SELECT 'aisles' AS entity, * FROM (DESCRIBE FROM aisles)
        UNION ALL SELECT 'departments' AS entity, * FROM (DESCRIBE FROM departments)
        UNION ALL SELECT 'products' AS entity, * FROM (DESCRIBE FROM products)
        UNION ALL SELECT 'orders' AS entity, * FROM (DESCRIBE FROM orders)
        UNION ALL SELECT 'order_products' AS entity, * FROM (DESCRIBE FROM order_products)
    ) JOIN table_names USING (entity) LEFT JOIN names ON name = column_name
),
cells AS (
    SELECT table_name, coalesce(new_name, name) AS column_name, text
    FROM (
        SELECT 'aisles' AS entity, COLUMNS(*)::VARCHAR FROM aisles
        UNION ALL BY NAME SELECT 'departments' AS entity, COLUMNS(*)::VARCHAR FROM departments
        UNION ALL BY NAME SELECT 'products' AS entity, COLUMNS(*)::VARCHAR FROM products
        UNION ALL BY NAME SELECT 'orders' AS entity, COLUMNS(*)::VARCHAR FROM orders
        UNION ALL BY NAME SELECT 'order_products' AS entity, COLUMNS(*)::VARCHAR FROM order_products
    ) UNPIVOT (text FOR name IN (COLUMNS(* EXCLUDE entity)))
    JOIN table_names USING (entity) LEFT JOIN names USING (name)
),
documents AS (
    SELECT file_name, table_name, json_extract(document, '$.colunas[*]') AS listed
    FROM (
        SELECT file_name, CASE WHEN json_valid(json_text) THEN json_text END::JSON AS document
        FROM data_dictionaries
    ) JOIN table_names ON (document ->> 'tabela') IN (entity, table_name)
    WHERE (document ->> 'camada') = 'silver'
),
entries AS (
    SELECT DISTINCT ON (file_name, column_name)
           table_name, file_name, coalesce(new_name, entry ->> 'nome') AS column_name,
           lower(entry ->> 'tipo') AS documented_type
    FROM (
        SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS position FROM documents
    ) LEFT JOIN names ON name = (entry ->> 'nome')
    WHERE column_name IS NOT NULL
    ORDER BY file_name, column_name, position
),
compared AS (
    SELECT table_name, file_name, column_name, documented_type, actual_type,
           CASE WHEN actual_type IS NULL THEN 'missing'
                WHEN entries.file_name IS NULL THEN 'undocumented'
                WHEN documented_type = actual_type THEN 'ok'
                ELSE 'type_differs' END AS status
    FROM entries
    FULL JOIN (FROM published LEFT JOIN documents USING (table_name))
        USING (table_name, file_name, column_name)
)
SELECT compared.*, if(status = 'missing', NULL, count(text)) AS value_count,
       if(documented_type IN ('int', 'bigint', 'boolean')
              AND actual_type IN ('int', 'bigint', 'string'),
          count(text) - count(*) FILTER (
              regexp_full_match(text, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
              AND CASE documented_type WHEN 'int' THEN try_cast(text AS INT) IS NOT NULL
                                       WHEN 'bigint' THEN try_cast(text AS BIGINT) IS NOT NULL
                                       ELSE try_cast(text AS INT) IN (0, 1) END),
          NULL) AS misfit_count
FROM compared LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3, 4, 5, 6
