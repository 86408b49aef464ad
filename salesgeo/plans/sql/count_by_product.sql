-- with: split_lines, typed_lines, valid_lines
SELECT category, name AS product_name, count(*) AS count FROM valid_lines GROUP BY category, name
