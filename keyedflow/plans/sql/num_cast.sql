SELECT seq,
  CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS as_int,
  CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS as_long,
  CASE WHEN regexp_full_match(line, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(line AS DOUBLE) END AS as_double,
  CAST(CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS VARCHAR) AS as_text
FROM num_lines
