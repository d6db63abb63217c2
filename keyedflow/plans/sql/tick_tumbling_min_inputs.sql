WITH ts_ AS (SELECT seq, src, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM tick_lines),
ticks AS (
  SELECT seq, src, TRY_CAST(f[1] AS BIGINT) AS ms, f[2] AS word, TRY_CAST(f[3] AS INTEGER) AS num FROM ts_
  WHERE len(f) >= 3 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)),
wm AS (
  SELECT *,
    max(CASE WHEN src = 0 THEN ms END) OVER o AS w0, max(CASE WHEN src = 1 THEN ms END) OVER o AS w1,
    max(CASE WHEN src = 2 THEN ms END) OVER o AS w2, max(CASE WHEN src = 3 THEN ms END) OVER o AS w3
  FROM ticks WINDOW o AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT word, num, (ms - ((ms % 5000) + 5000) % 5000) AS s,
  CASE WHEN w0 IS NULL OR w1 IS NULL OR w2 IS NULL OR w3 IS NULL THEN NULL ELSE least(w0, w1, w2, w3) END AS m FROM wm)
SELECT word, make_timestamp((s) * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end, CAST(sum(num) AS BIGINT) AS total FROM k WHERE m IS NULL OR s + 5000 - 1 > m GROUP BY word, s
