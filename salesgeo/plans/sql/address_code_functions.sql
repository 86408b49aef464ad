-- with: split_lines, typed_lines, code_lookup_entries, code_entry_ranges, code_range_index
SELECT t.ipaddr AS address, t.ip, CASE WHEN t.code_key <= x.hi THEN x.code END AS code
FROM (SELECT DISTINCT ipaddr, ip, code_key FROM typed_lines) t ASOF LEFT JOIN code_range_index x ON t.code_key >= x.lo
