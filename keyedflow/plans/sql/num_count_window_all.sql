WITH nums AS (
  SELECT seq, arrival, TRY_CAST(line AS INTEGER) AS num FROM num_lines
  WHERE (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)),
n AS (SELECT (row_number() OVER (ORDER BY seq) - 1) // 5 AS window_index, num FROM nums)
SELECT CAST(window_index AS BIGINT) AS window_index, CAST(sum(num) AS BIGINT) AS total FROM n GROUP BY window_index HAVING count(*) = 5
