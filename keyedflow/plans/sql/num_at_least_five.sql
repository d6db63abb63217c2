WITH nums AS (
  SELECT seq, arrival, TRY_CAST(line AS INTEGER) AS num FROM num_lines
  WHERE (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL))
SELECT seq, num FROM nums WHERE num >= 5
