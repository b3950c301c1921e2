-- Each line once for every keyword that it contains.
SELECT seq, 'spark' AS keyword, line FROM text_lines WHERE contains(line, 'spark')
UNION ALL
SELECT seq, 'hadoop', line FROM text_lines WHERE contains(line, 'hadoop')
