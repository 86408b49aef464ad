-- with: split_lines, typed_lines, valid_lines
SELECT category, product_name, revenue, rank FROM (
  SELECT category, name AS product_name, sum(price) AS revenue,
         row_number() OVER (PARTITION BY category ORDER BY sum(price) DESC, name ASC) AS rank
  FROM valid_lines WHERE isfinite(price) GROUP BY category, name
) WHERE rank <= 10
