-- with: split_lines
SELECT p[2] AS category, count(*) AS quantity FROM split_lines WHERE n_fields >= 2 GROUP BY 1 ORDER BY quantity DESC, category ASC LIMIT 10
