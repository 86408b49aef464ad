-- with: split_lines
SELECT file_path, line_no, CAST(n_fields AS INTEGER) AS n_fields,
       p[1] AS f1, p[2] AS f2, p[3] AS f3, p[4] AS f4, p[5] AS f5, p[6] AS f6
FROM split_lines
