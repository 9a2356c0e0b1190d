WITH RECURSIVE rules(rule_host, rule_path, allow) AS (
    VALUES ('net', '/', false), ('example.net', '/en/', true),
           ('example.com', '/de/', false), ('org', '/fr/', true)
), located AS (
    SELECT page_id, html,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), ruled AS MATERIALIZED (
    SELECT page_id, host, path, rule_host || rule_path AS rule, allow
    FROM located
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), edges AS (
    SELECT DISTINCT host AS source,
           translate(linked, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target
    FROM (SELECT host, unnest(regexp_extract_all(
              regexp_replace(html, '(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)', '', 'g'),
              '(?i)<a(?:\s[^<>]*?)??\shref\s*=\s*["'']?\s*(?:https?:)?//([^/?#"''\s<>]+)',
              1)) AS linked
          FROM located)
    WHERE source NOT IN ('', target)
), moves AS MATERIALIZED (
    SELECT *, 0.85::DOUBLE / count(*) OVER (PARTITION BY trusted, host) AS share
    FROM (SELECT true AS trusted, source AS host, target AS next FROM edges
          UNION ALL SELECT false, target, source FROM edges)
), walks(step, trusted, host, arrived) AS (
    SELECT 0, allow, host, 0.15::DOUBLE
    FROM ruled WHERE host <> '' GROUP BY host, allow
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY host) AND allow IS NOT NULL
    UNION ALL
    SELECT step + 1, trusted, next, sum(arrived * share)
    FROM walks JOIN moves USING (trusted, host) WHERE step < 20 GROUP BY ALL
), scores AS (
    SELECT host, sum(arrived * trusted::INT) AS trust, sum(arrived * (NOT trusted)::INT) AS distrust
    FROM walks GROUP BY host
)
SELECT page_id, host, path, rule,
       if(coalesce(allow, distrust - trust <= 0.02, true), 'allow', 'block') AS verdict,
       coalesce(trust, 0) AS trust, coalesce(distrust, 0) AS distrust
FROM ruled LEFT JOIN scores USING (host)
