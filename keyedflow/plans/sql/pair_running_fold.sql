WITH ps AS (SELECT seq, arrival, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM pair_lines),
pairs AS (
  SELECT seq, arrival, f[1] AS word, TRY_CAST(f[2] AS INTEGER) AS num FROM ps
  WHERE len(f) >= 2 AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
SELECT seq, word, num, CAST(1000 + sum(num) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS value FROM pairs
