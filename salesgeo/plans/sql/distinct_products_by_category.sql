-- with: split_lines, typed_lines, valid_lines
SELECT category, count(DISTINCT name) AS products FROM valid_lines GROUP BY category
