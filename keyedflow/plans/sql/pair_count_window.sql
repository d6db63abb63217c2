WITH ps AS (SELECT seq, arrival, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM pair_lines),
pairs AS (
  SELECT seq, arrival, f[1] AS word, TRY_CAST(f[2] AS INTEGER) AS num FROM ps
  WHERE len(f) >= 2 AND (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)),
n AS (SELECT word, (row_number() OVER (PARTITION BY word ORDER BY seq) - 1) // 5 AS window_index, num FROM pairs)
SELECT word, CAST(window_index AS BIGINT) AS window_index, CAST(sum(num) AS BIGINT) AS total FROM n GROUP BY word, window_index HAVING count(*) = 5
