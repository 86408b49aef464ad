-- with: split_lines, typed_lines, valid_lines
SELECT category, count(*) AS quantity FROM valid_lines GROUP BY category
