-- One row per delivered line and header name, with the field read as each type.
SELECT line_id, file_id, entity, file_name, load_date, batch_id, position, name, text,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS INT) END AS as_int,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS as_bigint,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(text AS DOUBLE) END AS as_double
FROM (
    SELECT *, names[position] AS name, fields[position] AS text
    FROM (SELECT *, unnest(generate_series(1, len(names))) AS position FROM $landing_records)
)
