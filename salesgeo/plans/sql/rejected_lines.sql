-- with: split_lines, typed_lines
SELECT file_path, line_no, line, reason FROM (
  SELECT file_path, line_no, arrived_at, line, 'short_line' AS reason FROM split_lines WHERE n_fields < 6
  UNION ALL
  SELECT file_path, line_no, arrived_at, line,
         CASE WHEN id IS NULL THEN 'bad_id' WHEN price IS NULL THEN 'bad_price' ELSE 'bad_address' END
  FROM typed_lines WHERE id IS NULL OR price IS NULL OR ip IS NULL
)
