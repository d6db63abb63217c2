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
events_ AS (
  SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS event_time FROM messages
  WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY kafka_ts, kpartition, koffset) = 1),
days AS (SELECT aid, uid, CAST(event_time AS DATE) AS day, min(CAST(event_time AS DATE)) OVER (PARTITION BY aid, uid) AS first FROM events_)
SELECT aid, day, count(*) AS events, count(DISTINCT uid) AS users, count(DISTINCT CASE WHEN first = day THEN uid END) AS new_users FROM days GROUP BY aid, day
