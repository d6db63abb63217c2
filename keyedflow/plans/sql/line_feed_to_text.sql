SELECT line FROM pair_lines
