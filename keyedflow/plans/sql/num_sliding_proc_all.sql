WITH nums AS (
  SELECT seq, arrival, TRY_CAST(line AS INTEGER) AS num FROM num_lines
  WHERE (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)),
b AS (SELECT (epoch_us(arrival) - ((epoch_us(arrival) % 5000000) + 5000000) % 5000000) - k * 5000000 AS s, num FROM nums, range(2) r(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, CAST(sum(num) AS BIGINT) AS total FROM b GROUP BY s
