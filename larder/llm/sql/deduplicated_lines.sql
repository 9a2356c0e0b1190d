WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), filled AS (
    SELECT doc_id, number, bare, len(regexp_extract_all(bare, '[^ \t-\r]+')) AS words
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_order AS last_line,
           [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS passage
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
    UNION ALL
    SELECT doc_id, number, lead(number) OVER in_pairs, [bare, lead(bare) OVER in_pairs]
    FROM filled
    WINDOW in_pairs AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY words + lead(words) OVER in_pairs > 50
    UNION ALL
    SELECT doc_id, number, number, [bare] FROM filled WHERE words > 50
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM later
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(cleaned.n_lines, 0) AS n_lines,
       coalesce(cleaned.n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
