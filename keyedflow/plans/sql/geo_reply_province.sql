SELECT request_id,
  CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.regeocode') = 'OBJECT' AND len(json_keys(body, '$.regeocode')) > 0 THEN
    CASE json_type(body, '$.regeocode.addressComponent.province') WHEN 'VARCHAR' THEN json_extract_string(body, '$.regeocode.addressComponent.province') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(body, '$.regeocode.addressComponent.province') AS VARCHAR) END END AS province
FROM geo_replies
