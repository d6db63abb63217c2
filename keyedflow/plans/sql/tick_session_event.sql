WITH ts_ AS (SELECT seq, src, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM tick_lines),
ticks AS (
  SELECT seq, src, TRY_CAST(f[1] AS BIGINT) AS ms, f[2] AS word, TRY_CAST(f[3] AS INTEGER) AS num FROM ts_
  WHERE len(f) >= 3 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)),
wm AS (
  SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 0 AS wm
  FROM ticks),
kept AS (SELECT * FROM wm WHERE wm IS NULL OR ms + 5000 - 1 > wm),
g AS (SELECT word, ms AS t, num AS v,
    CASE WHEN ms - lag(ms) OVER (PARTITION BY word ORDER BY ms) <= 5000 THEN 0 ELSE 1 END AS new_s FROM kept),
sid AS (SELECT *, sum(new_s) OVER (PARTITION BY word ORDER BY t, new_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g)
SELECT word, make_timestamp((min(t)) * 1000) AS window_start, make_timestamp((max(t) + 5000) * 1000) AS window_end, CAST(sum(v) AS BIGINT) AS total FROM sid GROUP BY word, s
