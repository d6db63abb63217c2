WITH os AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines),
orders_ AS (
  SELECT seq, f[1] AS province, f[2] AS city, TRY_CAST(f[3] AS DECIMAL(18,2)) AS money FROM os
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[3] AS DECIMAL(18,2)) IS NOT NULL)
SELECT province, city, CAST(sum(money) AS DECIMAL(18,2)) AS total, count(*) AS orders FROM orders_ GROUP BY province, city
