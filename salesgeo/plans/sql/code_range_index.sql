-- with: code_lookup_entries, code_entry_ranges
-- One range per start (latest line), clipped below the next start.
SELECT lo, least(hi, lead(lo) OVER (ORDER BY lo) - 1) AS hi, code
FROM (SELECT lo, hi, code FROM code_entry_ranges QUALIFY row_number() OVER (PARTITION BY lo ORDER BY line_no DESC) = 1)
