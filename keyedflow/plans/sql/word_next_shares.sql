WITH tl AS (SELECT path, line_no, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM text_lines),
tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS word FROM tl),
followed AS (SELECT word, lead(word) OVER w AS next_word, lead(pos) OVER w AS next_pos FROM tokens WINDOW w AS (PARTITION BY path, line_no ORDER BY pos)),
counts AS (SELECT word, next_word, count(*) AS count FROM followed WHERE next_pos IS NOT NULL GROUP BY word, next_word)
SELECT word, next_word, count, count / sum(count) OVER (PARTITION BY word) AS share FROM counts
