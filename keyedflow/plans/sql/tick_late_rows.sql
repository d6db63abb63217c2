WITH ts_ AS (SELECT seq, src, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM tick_lines),
ticks AS (
  SELECT seq, src, TRY_CAST(f[1] AS BIGINT) AS ms, f[2] AS word, TRY_CAST(f[3] AS INTEGER) AS num FROM ts_
  WHERE len(f) >= 3 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)),
wm AS (
  SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM ticks),
k AS (SELECT seq, word, ms, (ms - ((ms % 5000) + 5000) % 5000) AS s, wm FROM wm)
SELECT seq, word, make_timestamp((ms) * 1000) AS event_time, make_timestamp((s) * 1000) AS window_start, make_timestamp((wm) * 1000) AS watermark FROM k WHERE s + 5000 - 1 <= wm
