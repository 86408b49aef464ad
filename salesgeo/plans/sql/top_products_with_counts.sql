-- with: split_lines, typed_lines, valid_lines
SELECT category, product_name, count FROM (
  SELECT category, name AS product_name, count(*) AS count,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, name ASC) AS rk
  FROM valid_lines GROUP BY category, name
) WHERE rk <= 10
