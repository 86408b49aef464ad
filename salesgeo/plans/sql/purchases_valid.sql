-- with: split_lines, typed_lines, valid_lines
SELECT file_path, line_no, arrived_at, id, category, name, price, date, ipaddr, ip FROM valid_lines
