WITH u AS (SELECT longitude, latitude, request_id, fetched_at,
    CASE WHEN json_type(body, '$.regeocode.addressComponent.province') = 'VARCHAR' THEN json_extract_string(body, '$.regeocode.addressComponent.province') END AS province,
    row_number() OVER (PARTITION BY longitude, latitude ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM geo_replies WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.regeocode') = 'OBJECT' AND len(json_keys(body, '$.regeocode')) > 0)
SELECT longitude, latitude, request_id, fetched_at, province FROM u WHERE rn = 1
