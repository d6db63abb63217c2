WITH records AS (
  SELECT topic, kpartition, koffset, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
  FROM activity_feed GROUP BY topic, kpartition, koffset),
prov_s AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM records WHERE topic = 'activity_prov' AND value IS NOT NULL),
prov AS (
  SELECT topic, value, kpartition, koffset, kafka_ts, f[1] AS uid, f[2] AS aid, f[3] AS time,
         TRY_CAST(f[4] AS INTEGER) AS event_type, f[5] AS province
  FROM prov_s WHERE len(f) >= 5 AND (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)),
geo_s AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM records WHERE topic = 'activity_geo' AND value IS NOT NULL),
geo AS (
  SELECT topic, value, kpartition, koffset, kafka_ts, f[1] AS uid, f[2] AS aid, f[3] AS time,
         TRY_CAST(f[4] AS INTEGER) AS event_type,
         TRY_CAST(f[5] AS DOUBLE) AS longitude, TRY_CAST(f[6] AS DOUBLE) AS latitude
  FROM geo_s WHERE len(f) >= 6 AND (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL) AND (regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL) AND (regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL)),
messages AS (
  SELECT topic, value, kpartition, koffset, kafka_ts, uid, aid, time, event_type, NULL AS longitude, NULL AS latitude, province AS written FROM prov
  UNION ALL SELECT topic, value, kpartition, koffset, kafka_ts, uid, aid, time, event_type, longitude, latitude, NULL FROM geo),
users AS (SELECT DISTINCT aid, uid FROM messages),
sizes AS (SELECT aid, count(*) AS n FROM users GROUP BY aid),
pairs AS (SELECT a.aid, b.aid AS related_aid, count(*) AS common_users FROM users a JOIN users b ON a.uid = b.uid AND a.aid <> b.aid GROUP BY 1, 2),
scored AS (SELECT p.*, common_users / (s.n + t.n - common_users) AS similarity FROM pairs p JOIN sizes s ON p.aid = s.aid JOIN sizes t ON related_aid = t.aid)
SELECT aid, CAST(row_number() OVER (PARTITION BY aid ORDER BY similarity DESC, related_aid) AS INTEGER) AS rank, related_aid, common_users, similarity
FROM scored QUALIFY rank <= 5
