-- Every purchase line with its ';' parts (trailing ';' removed) and part count.
SELECT file_path, line_no, arrived_at, line, p, len(p) AS n_fields
FROM (SELECT *, string_split(regexp_replace(line, ';+\z', ''), ';') AS p FROM purchase_lines)
