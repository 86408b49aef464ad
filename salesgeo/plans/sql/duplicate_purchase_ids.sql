-- with: split_lines, typed_lines, valid_lines
SELECT id, count(*) AS occurrences, count(DISTINCT line) AS distinct_lines, count(DISTINCT file_path) AS files
FROM valid_lines GROUP BY id HAVING count(*) >= 2
