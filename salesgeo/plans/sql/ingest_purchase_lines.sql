-- with: split_lines, typed_lines
SELECT file_path, line_no, arrived_at, id, category, name, price, date, ipaddr, ip FROM typed_lines
