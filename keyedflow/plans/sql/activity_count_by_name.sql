WITH records AS (
  SELECT topic, kpartition, koffset, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
  FROM activity_feed GROUP BY topic, kpartition, koffset),
prov_s AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM records WHERE topic = 'activity_prov' AND value IS NOT NULL),
prov AS (
  SELECT kpartition, koffset, kafka_ts, f[1] AS uid, f[2] AS aid, f[3] AS time,
         TRY_CAST(f[4] AS INTEGER) AS event_type, f[5] AS province
  FROM prov_s WHERE len(f) >= 5 AND (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)),
dim AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, name DESC NULLS LAST) AS rn
    FROM activities) WHERE rn = 1),
named AS (SELECT p.*, d.name AS activity_name FROM prov p LEFT JOIN dim d ON p.aid = d.id)
SELECT aid, activity_name, event_type, count(*) AS count FROM named GROUP BY aid, activity_name, event_type
