WITH records AS (
  SELECT topic, kpartition, koffset, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
  FROM activity_feed GROUP BY topic, kpartition, koffset)
SELECT topic, kpartition, koffset, kafka_ts, value FROM records WHERE topic IN ('activity_geo', 'activity_prov')
