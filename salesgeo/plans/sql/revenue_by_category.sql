-- with: split_lines, typed_lines, valid_lines
SELECT category, sum(price) AS revenue, count(*) AS purchases FROM valid_lines GROUP BY category
