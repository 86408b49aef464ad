-- with: split_lines
SELECT category, product_name, count FROM (
  SELECT p[2] AS category, p[3] AS product_name, count(*) AS count,
         row_number() OVER (PARTITION BY p[2] ORDER BY count(*) DESC, p[3] ASC) AS rk
  FROM split_lines WHERE n_fields >= 3 GROUP BY p[2], p[3]
) WHERE rk <= 10
