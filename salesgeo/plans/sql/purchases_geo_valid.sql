-- with: split_lines, typed_lines
SELECT file_path, line_no, price, ip FROM typed_lines WHERE price IS NOT NULL AND ip IS NOT NULL
