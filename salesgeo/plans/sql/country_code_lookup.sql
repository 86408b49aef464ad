-- with: split_lines, typed_lines, code_lookup_entries, code_entry_ranges, code_range_index
SELECT t.file_path, t.line_no, t.ipaddr AS address, CASE WHEN t.code_key <= x.hi THEN x.code END AS code
FROM typed_lines t ASOF LEFT JOIN code_range_index x ON t.code_key >= x.lo
