SELECT 'res' AS label, seq, line FROM pair_lines
