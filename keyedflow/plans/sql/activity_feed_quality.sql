WITH rec AS (SELECT topic, kpartition, koffset, count(*) AS copies, any_value(value) AS value FROM activity_feed GROUP BY topic, kpartition, koffset),
f AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM rec),
v AS (SELECT topic, copies, value IS NULL AS tomb,
      value IS NOT NULL AND CASE
        WHEN topic = 'activity_prov' THEN len(f) >= 5 AND (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)
        WHEN topic = 'activity_geo' THEN len(f) >= 6 AND (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL) AND (regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL)
        ELSE false END AS ok FROM f)
SELECT topic, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records, CAST(sum(CASE WHEN tomb THEN 1 ELSE 0 END) AS BIGINT) AS tombstones,
  CAST(sum(CASE WHEN NOT tomb AND NOT coalesce(ok, false) THEN 1 ELSE 0 END) AS BIGINT) AS invalid, CAST(sum(CASE WHEN coalesce(ok, false) THEN 1 ELSE 0 END) AS BIGINT) AS valid
FROM v GROUP BY topic
