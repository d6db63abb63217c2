WITH ps AS (SELECT seq, arrival, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM pair_lines),
pairs AS (
  SELECT seq, arrival, f[1] AS word, TRY_CAST(f[2] AS INTEGER) AS num FROM ps
  WHERE len(f) >= 2 AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)),
b AS (SELECT word, (epoch_us(arrival) - ((epoch_us(arrival) % 5000000) + 5000000) % 5000000) - k * 5000000 AS s, num FROM pairs, range(2) r(k))
SELECT word, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, CAST(sum(num) AS BIGINT) AS total FROM b GROUP BY word, s
