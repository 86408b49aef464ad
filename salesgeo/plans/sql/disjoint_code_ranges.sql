-- with: code_lookup_entries, code_entry_ranges, code_range_index
SELECT lo, hi, code FROM code_range_index
