WITH tl AS (SELECT path, line_no, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM text_lines),
tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS word FROM tl),
t AS (SELECT word AS field, CAST(count(*) AS VARCHAR) AS value FROM tokens GROUP BY word),
kv AS (SELECT DISTINCT hash_name, field, value FROM kv_store)
SELECT hash_name, field, value FROM kv WHERE NOT (hash_name = 'WORD_COUNT' AND field IN (SELECT field FROM t))
UNION ALL SELECT 'WORD_COUNT' AS hash_name, field, value FROM t
